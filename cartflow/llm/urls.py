"""URL filtering: host and path rules first, boosted trees for the rest.

The trees see lexical features only. Everything runs as DataFrame expressions
and MLlib stages inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["url_length", "host_length", "depth", "labels", "hyphens", "digit_share", "entropy", "parameters", "suffix_share", "suffix_rows"]
#: Characters whose frequencies make up the entropy.
ALPHABET = string.ascii_lowercase + string.digits + "-._/"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.com/de/`` fits its host and every subdomain when
    the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _lexical(rows: DataFrame) -> DataFrame:
    """``rows`` (url, host, path) with all features but the suffix statistics."""
    url = F.lower(F.coalesce("url", F.lit("")))
    size = F.greatest(F.length(url), F.lit(1))
    entropy = F.lit(0.0)
    for c in ALPHABET:
        share = (F.length(url) - F.length(F.replace(url, F.lit(c), F.lit("")))) / size
        entropy = entropy - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return rows.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
            "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "entropy": entropy,
            "parameters": (F.length(url) - F.length(F.replace(url, F.lit("="), F.lit("")))).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def judged_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", labelled: DataFrame | None = None, max_rows: int = 20_000) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    ``rules`` maps a rule to its verdict. URLs that no rule fits are judged by
    boosted trees, trained on ``labelled`` (url, verdict) or, without it, on the
    URLs that a rule allows or blocks. At most ``max_rows`` labels are used, those
    with the smallest hash of their URL. Where all of ``labelled`` agree, so does
    every verdict; without labels, or when all fitting rules agree, the trees have
    nothing to tell apart and the other URLs are allowed. Columns of ``pages``
    named like a result are replaced.
    """
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)

    def parsed(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
        return rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))

    rows = parsed(pages.select(F.struct("*").alias("page"), F.col(url).alias("url"))).withColumn("ruled", verdict)
    if labelled is None:
        known = rows.where("ruled is not null").select("url", "host", "path", F.col("ruled").alias("verdict"))
    else:
        known = parsed(labelled.select("url", "verdict")).where("verdict is not null").select("url", "host", "path", "verdict")
    known = _lexical(known.orderBy(F.xxhash64("url"), "url").limit(max_rows)).withColumn("label", (F.col("verdict") == "block").cast("double")).persist()
    try:
        counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        if len(counts) < 2:
            learned = F.lit("block" if 1.0 in counts and labelled is not None else "allow")
            judged = rows.withColumn("learned", learned)
        else:
            base = counts[1.0] / sum(counts.values())
            # At most one row for each of the bounded sample's suffixes.
            share = (F.sum("label") + 10 * base) / (F.count("*") + 10)
            suffixes = F.broadcast(known.groupBy("suffix").agg(share.alias("suffix_share"), F.count("*").cast("double").alias("suffix_rows")))
            full = lambda df: df.join(suffixes, "suffix", "left").fillna({"suffix_share": base, "suffix_rows": 0.0})
            assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
            model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=5).fit(assembler.transform(full(known)).select("features", "label"))
            scored = model.transform(assembler.transform(full(_lexical(rows))))
            judged = scored.withColumn("learned", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
        names = ["host", "path", "rule", "verdict"]
        kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in names]
        return judged.select(*kept, "host", "path", "rule", F.coalesce("ruled", "learned").alias("verdict"))
    finally:
        known.unpersist()
