"""Web-archive revisits: give "not modified" records their content back.

A crawler that is told 304 Not Modified stores a revisit record without a body.
Each one is joined as of its time to the latest earlier full response of the
same canonical URL.  If the validators agree, it takes that response's body and
headers, updated by those of its own headers that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection; a 304 leaves them alone.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking
    parameters and closing slash, its host in lower case.  Null stays null."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\d*\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    asked = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    asked = F.array_sort(F.filter(asked, lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|gclid|fbclid|ref)(=|$)")))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; the first of equal names counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    values = F.transform(names, lambda n: F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"])
    return F.map_from_arrays(names, values)


def _tag(headers: Column) -> Column:
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve every revisit of a table of archive records; one row per row.

    ``records`` has ``record_id``, ``record_type`` (``response`` or
    ``revisit``; others pass through), ``url``, ``date``, ``headers`` (map) and
    ``body``; other columns stay.  Added are ``refers_to`` (record id of the
    response used) and ``status``: ``full`` for anything but revisits, and for
    these ``resolved``, ``mismatch`` (the entity tag, or else the modification
    time, differs), ``unvalidated`` (no validator to compare) or ``missing``
    (no earlier response, or no URL or date).  Only resolved revisits get
    headers and a body.  Header names come back in lower case.

    A URL's records are searched day by day, with the last response of earlier
    days carried over, so one busy URL is many small groups.
    """
    rows = records.drop("refers_to", "status").withColumns(
        {
            "headers": _lower_names(F.col("headers")),
            "_url": canonical_url(F.col("url")),
            "_at": F.unix_micros(F.col("date").cast("timestamp")),
            "_day": F.to_date("date"),
        }
    )
    timed = F.col("_url").isNotNull() & F.col("_at").isNotNull()
    visits = rows.where(timed & F.col("record_type").isin("response", "revisit")).select(
        "record_id", "record_type", "_url", "_at", "_day"
    )
    full = F.when(F.col("record_type") == "response", F.struct("_at", "record_id"))
    day = Window.partitionBy("_url", "_day")
    earlier = day.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("_url").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        visits.groupBy("_url", "_day")
        .agg(F.max(full).alias("last"))
        .select("_url", "_day", F.max("last").over(before).alias("carried"))
    )
    found = (
        visits.withColumn("same_day", F.max(full).over(earlier))
        .where("record_type = 'revisit'")
        .join(carried, ["_url", "_day"], "left")
        .select("record_id", F.coalesce("same_day", "carried")["record_id"].alias("refers_to"))
        .dropDuplicates(["record_id"])
    )
    responses = (
        rows.where(timed & (F.col("record_type") == "response"))
        .select(F.col("record_id").alias("refers_to"), F.col("headers").alias("_stored"), F.col("body").alias("_content"))
        .dropDuplicates(["refers_to"])
    )
    revisits = rows.where("record_type = 'revisit'").join(found, "record_id", "left").join(responses, "refers_to", "left")
    own, stored = F.col("headers"), F.col("_stored")
    by_tag, by_time = _tag(own) == _tag(stored), own["last-modified"] == stored["last-modified"]
    status = (
        F.when(F.col("refers_to").isNull(), "missing")
        .when(F.coalesce(by_tag, by_time).isNull(), "unvalidated")
        .when(F.coalesce(by_tag, by_time), "resolved")
        .otherwise("mismatch")
    )
    changed = F.map_filter(own, lambda name, _: ~name.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(changed, name)), changed)
    resolved = F.col("status") == "resolved"
    done = revisits.withColumn("status", status).withColumns(
        {"headers": F.when(resolved, merged).otherwise(own), "body": F.when(resolved, F.col("_content")).otherwise(F.col("body"))}
    )
    others = rows.where(~F.coalesce(F.col("record_type") == "revisit", F.lit(False))).withColumns(
        {"refers_to": F.lit(None).cast(rows.schema["record_id"].dataType), "status": F.lit("full")}
    )
    columns = [c for c in records.columns if c not in ("refers_to", "status")] + ["refers_to", "status"]
    return others.select(columns).unionByName(done.select(columns))
