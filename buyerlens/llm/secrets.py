"""Leaked secrets in texts, told from copied examples by who else has them, with built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.spans import matches
from buyerlens.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
_ASSIGNED = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": _ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?:\G|(?<![0-9a-f]))[0-9a-f]{24,}+",
    "random": r"(?:\G|(?<![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{20,}+",
}
EXAMPLE_OWNERS = 5  # owners from which on a value is a copied example and no live secret
LIVE_OWNERS = 2     # owners up to which a random-looking value counts as somebody's own


def _secret(kind: str, value: Column) -> Column:
    """The secret itself, without the name it is assigned to."""
    return F.regexp_extract(value, _ASSIGNED, 1) if kind == "assign" else value


def _looks_random(value: Column) -> Column:
    count = lambda p: F.length(F.regexp_replace(value, p, ""))
    return (count("[^0-9]") >= 4) & (count("[^A-Za-z]") >= 4) & (F.size(F.array_distinct(F.split(value, ""))) >= 10)


def _spans(kind: str, text: Column) -> Column:
    found = matches(text, PATTERNS[kind])
    if kind == "assign":
        found = F.filter(found, lambda s: F.length(_secret(kind, s["value"])) >= 6)
    if kind == "random":
        found = F.filter(found, lambda s: _looks_random(s["value"]))
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["stop"].alias("stop"),
        F.lit(kind).alias("kind"), F.xxhash64(_secret(kind, s["value"])).alias("secret")))


def leaked_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Find secrets in whole texts and tell live ones from copied examples.

    Rules find values assigned to a telling name, access key ids and long hex
    strings; any other long random-looking token is a candidate too.  Hashes of
    all candidates are counted over the corpus by distinct repository and
    owner.  A value of EXAMPLE_OWNERS owners or more is a widely copied
    example; a candidate of at most LIVE_OWNERS that no rule found is added.

    ``docs`` needs doc_id, text and the columns named by ``owner`` and
    ``repository``; a null text counts as empty, rows without an owner share
    one, and repeated rows of one doc_id give equal rows.  Returns one row per
    row of ``docs``: doc_id, confirmed (the rules' spans), spans (with those
    added) and live (``spans`` without copied examples), each an array of (start, rank, stop, kind, owners, repositories)
    sorted by start and kind, in code points with ``stop`` exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                               F.col(repository).cast("string").alias("repository"),
                               F.concat(*(_spans(k, text) for k in KINDS)).alias("found")), "secrets")
    # Judged within the array, so that no row carries all spans of its document.
    ruled = lambda s: (s["rank"] == 3) & F.exists("found", lambda b: (
        (b["rank"] < 3) & (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    rows = found.where("size(found) > 0").select("doc_id", "owner", "repository", F.explode(F.transform(
        "found", lambda s: s.withField("ruled", ruled(s)))).alias("s"))
    counts = (rows.select("s.secret", "owner", "repository").distinct().groupBy("secret", "owner")
              .agg(F.count("*").alias("n")).groupBy("secret")
              .agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    judged = (rows.select("doc_id", "s.*").join(counts, "secret")
              .where(f"rank < 3 or (not ruled and owners <= {LIVE_OWNERS})")
              .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
                  "start", "rank", "stop", "kind", "owners", "repositories"))).alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("doc_id").join(judged, "doc_id", "left").withColumn("spans", F.coalesce("spans", none)).select(
        "doc_id", F.filter("spans", lambda s: s["rank"] < 3).alias("confirmed"), "spans",
        F.filter("spans", lambda s: s["owners"] < EXAMPLE_OWNERS).alias("live"))


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every live secret in ``text`` masked; other texts, rows and columns stay as they are.

    Equal texts have equal secrets, so these are joined by the text's digest,
    which rows without a doc_id have too.
    """
    digest = F.sha2("text", 256)
    texts = docs.select(digest.alias("doc_id"), "text", "source", F.col("doc_id").alias("repository"))
    live = (leaked_secrets(texts, repository="repository").where("size(live) > 0")
            .select(F.col("doc_id").alias("digest"), "live").dropDuplicates(["digest"]))
    text = F.col("row.text")

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["stop"] <= done["at"], done).otherwise(F.struct(
            s["stop"].alias("at"),
            F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(done["text"], gap, F.lit(mask))).alias("text")))

    masked = F.aggregate("live", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    # In one struct, the documents' columns cannot clash with those that are joined.
    return (docs.select(digest.alias("digest"), F.struct("*").alias("row")).join(live, "digest", "left")
            .select(F.col("row").withField("text", F.when(F.col("live").isNull(), text).otherwise(masked)).alias("row"))
            .select("row.*"))
