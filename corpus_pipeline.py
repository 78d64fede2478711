"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, applies one
operator of ``icehouse.llm`` to all of them and lets its decisions take effect.
Stages return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icehouse.llm.common import materialize, read_table
from icehouse.llm.language_id import UNDETERMINED, learn_languages, predict_languages
from icehouse.llm.mixing import mix_documents, word_count
from icehouse.llm.packing import pack_documents
from icehouse.llm.quality_rules import judge_quality
from icehouse.llm.simhash import simhash_groups

# Below this probability a text is in none of the known languages.
MIN_LANGUAGE_SCORE = 0.4


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under neutral column names, and those names by their own.

    So no column that an operator adds can replace one of the documents.  ``row_key``
    stands for a document's id and text, as ids may be null or shared.
    """
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    plain = docs.toDF(*names.values())
    return plain.withColumn("row_key", F.xxhash64(names["doc_id"], names["text"])), names


def _as_before(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    return rows.select(*(F.col(c).alias(name) for name, c in names.items()))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the labelled ones have.

    Null texts and texts without letters have no language and go; repeated rows stay.
    """
    rows, names = _apart(docs)
    judged = predict_languages(rows, learn_languages(rows, names["text"], names["lang"]), names["text"])
    kept = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _as_before(judged.where(kept), names)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that no base rule and no learned rule rejects.

    Null texts count as empty and go; repeated rows stay.
    """
    rows, names = _apart(docs)
    labelled = rows.withColumn("doc_id", F.col(names["doc_id"]))
    judged = judge_quality(labelled, read_table(spark, sf_dir, "labels"), text=names["text"], also=("row_key",))
    return _as_before(rows.join(judged.where("kept").select("row_key"), "row_key", "left_semi"), names)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, repeated rows included."""
    rows, names = _apart(docs)
    first = simhash_groups(rows, "row_key", names["text"]).where("row_key = component_id").select("row_key")
    return _as_before(rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]), names)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words.

    A null source is a source of its own; documents without words are left out.
    """
    rows, names = _apart(docs)
    mixed = mix_documents(rows, F.array(names["source"]), word_count(F.col(names["text"])), "row_key")
    copies = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return _as_before(copies, names)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("SimHash near-dedup", one_of_each_group),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline-" + name.lower().replace(" ", "-"))
    return docs
