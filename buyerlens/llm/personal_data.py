"""Personal data in texts: pattern rules plus boosted trees over wider proposals, with built-in functions alone."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.spans import matches
from buyerlens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# A match begins where the last one ended or after a character that cannot belong to it,
# so that long runs of such characters are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Anything that may be an address or a number of a person, however written.
PROPOSALS = (
    r"(?:\G|(?<![\w.%+-]))[\w.%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)*+",
    r"(?:\+|\()?[0-9](?:[\x20().\x2F-]{0,2}[0-9]){6,}+",
)
FEATURES = ["n_chars", "n_digits", "n_groups", "n_dots", "n_dashes", "n_blanks", "first_digit", "at_sign", "plus",
            "letter_before", "letter_after", "told"]
LEAST_PRECISION = 0.95  # precision on held-out proposals that a redaction threshold must reach


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of card numbers."""
    doubled = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c, i: F.when(
        i % 2 == 1, (c.try_cast("int") * 2) % 10 + F.floor(c.try_cast("int") / 5)).otherwise(c.try_cast("int")))
    return F.aggregate(doubled, F.lit(0).cast("bigint"), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: F.when(
            F.length(part(p)) <= 3, F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255).otherwise(False))
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(value)).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _of_kind(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), s["start"].alias("start"), s["stop"].alias("stop"),
        F.lit(kind).alias("kind")))


def _features(rows: DataFrame) -> DataFrame:
    value, count = F.col("value"), lambda p: F.length(F.regexp_replace("value", f"[^{p}]", "")).cast("double")
    return (rows.withColumn("n_chars", F.length(value).cast("double")).withColumn("n_digits", count("0-9"))
            .withColumn("n_groups", F.size(F.split(value, "[^0-9]+")).cast("double"))
            .withColumn("n_dots", count(".")).withColumn("n_dashes", count("-")).withColumn("n_blanks", count(r"\x20"))
            .withColumn("first_digit", F.coalesce(_digits(value).substr(1, 1).try_cast("double"), F.lit(-1.0)))
            .withColumn("at_sign", value.rlike(r"@|[\[(]at[\])]").cast("double"))
            .withColumn("plus", value.startswith("+").cast("double"))
            .withColumn("letter_before", F.col("before").rlike(r"\p{L}$").cast("double"))
            .withColumn("letter_after", F.col("after").rlike(r"^\p{L}").cast("double"))
            .withColumn("told", F.col("before").rlike("(?i)mail|phone|tel|call|card|visa|addr|contact|ip|reach")
                        .cast("double")))


def _overlaps(spans: Column, start: Column, stop: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < stop) & (start < s["stop"]))


def _fit(looks: DataFrame) -> GBTClassificationModel | None:
    """Boosted trees that tell confirmed looks from others; None where ``looks`` has only one of the two."""
    if looks.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, maxMemoryInMB=64, weightCol="n").fit(looks)


def _scored(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p", vector_to_array("probability")[1])


def _chosen(proposals: DataFrame) -> DataFrame:
    """Proposals that no rule confirmed but that look like confirmed ones, by doc_id.

    The trees see format and context, never the rules' check sums and ranges,
    and learn from all proposals which looks go with a confirmed span.  Many
    proposals look the same, so each look is one training row, weighted by how
    often it occurs.  The threshold is the lowest with the precision wanted when
    trees grown on one half of the values judge the other half.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    half = F.pmod(F.xxhash64("value"), F.lit(2))
    looks = assembler.transform(stored(
        _features(proposals).groupBy(*FEATURES, F.col("confirmed").cast("double").alias("label"), half.alias("half"))
        .agg(F.count("*").cast("double").alias("n")), "looks")).select("features", "label", "half", "n")
    halves = [_fit(looks.where(F.col("half") != h)) for h in (0, 1)]
    if None in halves:
        return proposals.where("false").select("doc_id", "start", "stop", "value")
    judged = [_scored(model, looks.where(F.col("half") == h)) for h, model in enumerate(halves)]
    steps = (judged[0].union(judged[1]).groupBy(F.floor(F.col("p") * 20).alias("step"))
             .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).orderBy(F.desc("step")))
    n = right = 0
    threshold = 2.0
    for row in steps.collect():
        n, right = n + row["n"], right + row["right"]
        if row["step"] >= 10 and right >= LEAST_PRECISION * n:
            threshold = row["step"] / 20
    return _scored(_fit(looks), assembler.transform(_features(proposals.where("not confirmed")))).where(
        F.col("p") >= threshold).select("doc_id", "start", "stop", "value")


def personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

    Rules confirm spans of each kind: the patterns above, with parts of an
    address at most 255, card numbers of 13 to 19 digits that pass the check
    sum, and phone numbers of 9 to 15 digits.  Wider patterns propose more,
    overlapping spans, of which boosted trees select those that look like
    confirmed ones.  No rule's span is ever dropped.

    ``docs`` needs doc_id (unique) and text; null counts as empty.  Returns one
    row per document: doc_id, confirmed and spans, both arrays of (rank, start,
    stop, kind) sorted by kind and start, in code points with ``stop`` exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    rules = F.concat(*(_of_kind(k, F.filter(matches(text, p), lambda s: _valid(k, s["value"])))
                       for k, p in PATTERNS.items()))
    around = lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value"),
        F.substring(text, F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20))).alias("before"),
        F.substring(text, s["stop"] + 1, F.lit(1)).alias("after"))
    found = stored(docs.select("doc_id", rules.alias("rules"),
                               F.transform(F.concat(*(matches(text, p) for p in PROPOSALS)), around).alias("proposals")),
                   "personal")
    # Judged within the array, so that no row carries all spans of its document.
    proposals = found.select("doc_id", F.explode(F.transform("proposals", lambda s: s.withField(
        "confirmed", _overlaps(F.col("rules"), s["start"], s["stop"])))).alias("s")).select("doc_id", "s.*")
    kind = (F.when(F.col("value").rlike(r"@|[\[(]at[\])]"), "email")
            .when(F.col("value").rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(F.length(_digits(F.col("value"))) >= 13, "card").otherwise("phone"))
    more = (_chosen(proposals).withColumn("kind", kind).groupBy("doc_id").agg(F.collect_set(F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank") - 1,
        "start", "stop", "kind")).alias("more")))
    spans = F.when(F.col("more").isNull(), F.col("rules")).otherwise(
        F.array_sort(F.concat("rules", F.col("more").cast("array<struct<rank:int,start:int,stop:int,kind:string>>"))))
    return found.select("doc_id", "rules").join(more, "doc_id", "left").select(
        "doc_id", F.col("rules").alias("confirmed"), spans.alias("spans"))
