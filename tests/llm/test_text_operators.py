"""Text operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from icehouse.llm import language_id, language_model, main_text, mixing, packing, quality_rules, simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \t\n ", "one", "one two", "A b A b A b A b", "x\n\nx\nx\n", "é ñ ö  12   3", "a  b   c \n d", "z " * 3000]
BODY = "The ice is cut into blocks and kept under straw until summer."
ADVERTS = "<div class=ad>Buy</div>" * 3
LINKS = "<li><a href=/m>More</a>" * 4
TEASERS = "<article><h3><a href=/t>Teaser</a></h3></article>" * 4
SCHEMA = "doc_id bigint, text string, lang string, source string, size string, score string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, one row twice, and columns named like the operators' own."""
    rows = [(i, t, "en", "s", "a", "b") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def test_statistics_match_a_plain_count(odd_docs):
    for row in quality_rules.with_statistics(odd_docs).collect():
        text = row["text"] or ""
        words = WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)


def test_learned_rules_find_planted_junk(spark):
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        word = "w$$$" if bad else "word"
        rows.append((i, " ".join(f"{word}{(i * 7 + k) % 97}" for k in range(80)), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    judged = quality_rules.judge_quality(docs, docs.select("doc_id", "quality")).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(0, 400, 4))
    unlabelled = quality_rules.judge_quality(docs, docs.select("doc_id", "quality").limit(0))
    assert unlabelled.where("kept").count() == 400


def test_fingerprints_group_like_all_pairs(spark, odd_docs):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [int(c) ^ (1 << int(b)) for c in codes for b in rng.integers(0, 63, 4)]
    values = sorted({int(c) for c in codes} | set(near))
    frame = spark.createDataFrame([(v,) for v in values], "code bigint")
    for nodes in (4096, 2):  # with one tree per band value, and with many
        links = {tuple(sorted(r)) for r in simhash.near_fingerprints(frame, 3, nodes).collect()}
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        assert _groups(values, links) == _groups(
            values, {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
        )
    rows = {r["doc_id"]: r for r in simhash.simhash_groups(odd_docs).collect()}
    assert rows[0]["fingerprint"] == "0" * 16 and {rows[i]["component_id"] for i in (0, 1, 2)} == {0}


def _groups(nodes, links) -> set[frozenset]:
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


def test_packing_is_whole_and_gapless(odd_docs):
    rows = packing.pack_documents(odd_docs, capacity=64, with_ids=True).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= -(-sum(r["length"] for r in rows) // 64) + 1
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(ODD_TEXTS):
        pieces = sorted((r["piece"], r["start"], r["ids"]) for r in rows if r["doc_id"] == doc_id)[:: 2 if doc_id == 5 else 1]
        assert [i for *_, ids in pieces for i in ids] == [*plain.encode(text or "", add_special_tokens=False).ids, 2]


def test_best_fit_runs_equal_one_by_one_packing():
    rng = np.random.default_rng(5)
    for _ in range(50):
        lengths = rng.integers(1, 33, rng.integers(1, 80)).tolist()
        gaps: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [g for g in gaps if g >= length]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else 32) - length)
        held: Counter = Counter()
        runs = sorted(packing.best_fit_runs(Counter(lengths), 32).tolist())
        for run, following in zip(runs, [*runs[1:], None]):
            length, first, sequence, offset, each = run
            end = following[1] if following and following[0] == length else Counter(lengths)[length]
            for rank in range(end - first):
                place = sequence + rank // each
                assert offset + rank % each * length + length <= 32
                held[place] += length
        assert max(held.values()) <= 32 and sum(held.values()) == sum(lengths)
        assert len(held) == len(gaps)


def test_targets_and_flow_over_overlapping_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, size bigint")
    targets = {r["source"]: r["target"] for r in mixing.weighted_targets(sizes, 315).collect()}
    assert targets["a"] == 20 and abs(sum(targets.values()) - 315) < 1e-9 and targets[None] * 2 == targets["b"]
    flow = mixing.route_capacity({("a",): 10, ("a", "b"): 10, ("b",): 5}, {"a": 15, "b": 10})
    assert sum(n for (_, s), n in flow.items() if s == "a") == 15
    assert sum(n for (p, _), n in flow.items() if p == ("a", "b")) == 10  # met without repeating anything


def test_added_token_in_a_text(spark):
    folder = os.environ["TOKENIZER_DIR"]
    known = packing.TokenIds(packing.read_ranks(os.path.join(folder, packing.VOCABULARY)))
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["<|endoftext|>", "a <|endoftext|> b", "x<|endoftext|><|endoftext|>\n y", "<|endoftext|", " <|endoftext|>  z"]:
        assert np.frombuffer(known.of(text), dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_mixture_meets_targets_and_repeats_itself(spark):
    rows = [(i, "hot" if i % 3 else None, 1 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, words bigint")
    mixed = [r.asDict() for r in mixing.mix_documents(docs, F.array("source"), F.col("words")).collect()]
    again = mixing.mix_documents(docs, F.array("source"), F.col("words")).collect()
    assert {(r["doc_id"], r["copies"]) for r in mixed} == {(r["doc_id"], r["copies"]) for r in again}
    for source in ("hot", None):
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["targets"][0]["target"]) <= 7


def test_mixture_of_many_and_of_overlapping_sources(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("host"), F.col("id") % 20_000).alias("source"), F.lit(10).cast("bigint").alias("words")
    )
    many = mixing.mix_documents(docs, F.array("source"), F.col("words"))
    taken = many.agg(F.sum(F.col("copies") * F.col("size")), F.max(F.size("targets")), F.count(F.lit(1))).first()
    assert abs(taken[0] - 1.5 * 300_000) <= 0.05 * 450_000 and tuple(taken)[1:] == (1, 30_000)

    # All words of ``b`` and ``c`` are shared with others.
    shared = docs.where("doc_id < 900").withColumn("of", F.when(F.col("doc_id") % 3 == 0, F.array(F.lit("a"), F.lit("b"))).when(F.col("doc_id") % 3 == 1, F.array(F.lit("b"), F.lit("c"))).otherwise(F.array(F.lit("a"))))
    mixed = mixing.mix_documents(shared, F.col("of"), F.col("words"))
    got = {r["s"]: r["sum(size)"] for r in mixed.select("size", F.explode("served").alias("s")).groupBy("s").sum("size").collect()}
    wanted = {t["source"]: t["target"] for t in mixed.select(F.explode("targets").alias("t")).select("t.*").distinct().collect()}
    assert abs(sum(wanted.values()) - 1.5 * 9000) < 1
    assert all(abs(got[s] - wanted[s]) <= 20 for s in wanted)


def test_language_of_held_out_texts(spark, sf_mid, odd_docs):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = language_id.learn_languages(docs.where("doc_id % 2 = 0"))
    judged = language_id.predict_languages(docs.where("doc_id % 2 = 1 AND lang IS NOT NULL"), model)
    assert judged.where("lang = lang_pred").count() >= 0.97 * judged.count()
    odd = {r["doc_id"]: r for r in language_id.predict_languages(odd_docs, model).collect()}
    assert [odd[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3 and odd[0]["score"] == 0
    assert language_id.learn_languages(docs.limit(0)).predict("text") == ("und", 0.0)


def test_language_model_counts_and_beats_the_base(spark, sf_mid, odd_docs):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("learn", F.col("doc_id") % 5 != 0)
    rows = language_model.score_texts(docs, "learn").collect()
    assert len(rows) == docs.count()
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    odd = {r["doc_id"]: r for r in language_model.score_texts(odd_docs.withColumn("learn", F.lit(True)), "learn").collect()}
    assert odd[0]["n_tokens"] == 1 and odd[0]["n_known"] == 1 and odd[0]["train_tokens"] == sum(
        len(WORDS.findall(t or "")) + 1 for t in [*ODD_TEXTS, ODD_TEXTS[5]]
    )
    unlearnt = language_model.score_texts(odd_docs.withColumn("learn", F.lit(False)), "learn").first()
    assert unlearnt["n_known"] == 0 and np.isfinite(unlearnt["score"])


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert packing.pack_documents(none).count() == 0
    assert simhash.simhash_groups(none).count() == 0
    assert language_model.score_texts(none.withColumn("learn", F.lit(True)), "learn").count() == 0
    assert mixing.mix_documents(none, F.array("source"), F.lit(1).cast("bigint")).count() == 0
    assert quality_rules.judge_quality(none, none.select("doc_id", F.lit(1).alias("quality"))).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<nav>Menu</nav><article><h1>T</h1><p>a  <b>b</b>\n c<p>d<div class='ad'>buy</div><p>e</article><footer>f", "T\na b c\nd\ne"),
        ("<script>var x='<p>no</p>'</script><style>p{}</style><p>yes</p><!-- <p>no</p> --><form>q</form>", "yes"),
        ("<article><p>Said</p><section id=comments><p>First!</p></section></article>", "Said"),
        ("<article><p>cut off <a hre", "cut off"),
        (f"<div><p>{BODY}<p>{BODY}</div>{TEASERS}", f"{BODY}\n{BODY}"),
        (f"<main><p>{BODY}<ul>{LINKS}</ul></main>", f"{BODY}\nMore\nMore\nMore\nMore"),
        (f"<article><a name=top><p>{BODY}</article>", BODY),
        (f"<h1>Ice</h1>{ADVERTS}<p>{BODY * 9}{ADVERTS}<p>The end.", f"Ice\n{BODY * 9}\nThe end."),
        (f"<p>{BODY * 9}<ul>{LINKS}</ul><p>The end.", f"{BODY * 9}\nMore\nMore\nThe end."),
        (f"<p>{BODY}<ul>{LINKS}</ul><p><a href=/a>Home page</a> | <a href=/b>Contact</a>", BODY),
        (f"<div class='no-sidebar'><p>{BODY}</div>", BODY),
        (f"<div class='widget-content'><h1>Ice</h1><p>{BODY}<p>{BODY}</div><p>More", f"Ice\n{BODY}\n{BODY}\nMore"),
        (f"<form action=/all><nav>Menu</nav><h1>Ice</h1><p>{BODY}<p>{BODY}</form>", f"Ice\n{BODY}\n{BODY}"),
        (f"<p>{BODY}<form><p>Your name<p>Your mail</form>", BODY),
        ("<p>" + "&#105;&#99;&#101; " * 9 + "<a href=/w>&#119;&#97;&#116;&#101;&#114;</a>", "ice " * 9 + "water"),
        (f"<p>{BODY}<ol class=commentlist><li>First!</ol><div>&copy; 2024 Ice &amp; Sons. All rights reserved.</div>", BODY),
        (f"<p>{BODY}<p>&copy; is the sign of copyright.", f"{BODY}\n\u00a9 is the sign of copyright."),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_language_of_a_much_copied_text_is_learned(spark):
    """Made-up sentences: English in many versions, German as copies of one text."""
    rows = [(f"the ice plant sold {i} bags to the shop at the corner", "en") for i in range(300)]
    rows += [("das Eis wird jeden Morgen frisch an alle Läden geliefert", "de")] * 1000 + [("123", "xx"), (None, "yy")]
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"), rows_per_language=10)
    assert model.languages == ["de", "en"]
    assert model.predict("das Eis wird jeden Morgen frisch an alle Läden geliefert")[0] == "de"


def test_very_long_text_without_repetition(spark):
    """Five million different words, and the same with its first three repeated at the end."""
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(5_000_000)), lambda x: F.hex(x)), " ")
    docs = spark.range(2).select("id", F.when(F.col("id") == 0, text).otherwise(F.concat(text, F.lit(" 1 2 3"))).alias("text"))
    counted = quality_rules.with_statistics(docs.repartition(2, "id")).select("id", "n_words", "n_repeat_words").collect()
    assert {tuple(r) for r in counted} == {(0, 5_000_000, 0), (1, 5_000_003, 6)}
