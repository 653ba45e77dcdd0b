"""Finding personal data: wide candidates, boosted trees and calibrated thresholds.

Generators propose spans of e-mail addresses, network addresses, card numbers
and phone numbers, checked forms as well as looser ones.  Spans that pass their
kind's own check (a checksum, a range, a digit count) are always reported.
Boosted trees learn how disguised ones look and what stands around them: checked
spans are rewritten in looser forms, such as an address with "(at)" in it, and
set against look-alikes that fail their check.  Looser candidates that score as
high as the rewritten spans are reported too.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtab.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

#: Kind and pattern of each generator; the first one of a kind finds its checked form.
#: Possessive repeats and the look-behinds change no match, but keep long runs linear.
GENERATORS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[\x20-]?[0-9]){13,}+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[({](?:at|AT)[\])}]\x20?[A-Za-z0-9-]++(?:\x20?(?:[\[({](?:dot|DOT)[\])}]|\.)\x20?[A-Za-z0-9-]++)++"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[.\x20_/-]?[0-9]{4}){3}(?![0-9])"),
    ("phone", r"(?<![0-9+.])(?<!\+[0-9]{1,3}[\x20.-]?)(?:\(0?[0-9]{2,4}\)\x20?|0?[0-9]{2,4}[\x20./-])[0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9.])"),
)
CONTEXT = 24
#: Words before a span that speak for or against personal data.
FOR_WORDS = r"(?i)(mail|phone|tel|fon|call|mobile|fax|card|visa|credit|account|host|server|address|contact)"
AGAINST_WORDS = r"(?i)(version|release|order|invoice|isbn|serial|token|hash|key|ticket|build)"
#: Most places at which a feature is split. Spark looks for them in all rows up to the square of this number.
MOST_SPLITS = 512
#: Share of the rewritten spans of a kind that score at or above its threshold.
KEPT_SHARE = 0.95


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes(kind: Column, span: Column) -> Column:
    """Whether a span of a checked form passes its kind's check."""
    digits = _digits(span)
    small = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", span.rlike(rf"^{small}(?:\.{small}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .otherwise(F.length(digits).between(10, 15))
    )


def _proposals(text: Column) -> Column:
    """For every generator that matches: its number, the matches, and the texts between them.

    Of the text between two matches only its length and its ends are kept.
    """
    found = []
    for number, (_, pattern) in enumerate(GENERATORS):
        gaps = F.transform(
            F.split(text, pattern, -1),
            lambda g: F.struct(
                F.length(g).alias("size"), F.right(g, F.lit(CONTEXT)).alias("tail"), F.left(g, F.lit(2)).alias("head")
            ),
        )
        spans = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        hit = F.struct(F.lit(number).alias("generator"), spans.alias("spans"), gaps.alias("gaps"))
        found.append(F.when(text.rlike(pattern), hit))
    return F.array_compact(F.array(*found))


def _with_span_features(spans: DataFrame) -> DataFrame:
    """What the trees see of ``span`` itself."""
    digits = _digits(F.col("span"))
    return spans.withColumns(
        {
            "n_chars": F.length("span"),
            "n_digits": F.length(digits),
            "n_different": F.size(F.array_distinct(F.split(digits, ""))),
            "n_signs": F.length(F.regexp_replace("span", "[A-Za-z0-9]", "")),
            "sums_up": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)).cast("int"),
        }
    )


def _disguised(kind: Column, span: Column) -> Column:
    """A checked span as someone hiding it from simple patterns would write it."""
    spelled = F.regexp_replace(F.replace(span, F.lit("@"), F.lit(" (at) ")), r"\.(?=[^@]*$)", " (dot) ")
    digits = _digits(span)
    grouped = F.concat_ws(".", *[F.substring(digits, at, 4) for at in (1, 5, 9)], F.substring(digits, 13, 7))
    national = F.concat_ws("-", F.substring(F.right(digits, F.lit(10)), 1, 3), F.substring(F.right(digits, F.lit(7)), 1, 3), F.right(digits, F.lit(4)))
    return F.when(kind == "email", spelled).when(kind == "card", grouped).when(kind == "phone", national).otherwise(span)


def _candidates(marked: DataFrame) -> DataFrame:
    """One row for each proposed span, with its place in the text and its features."""
    one = marked.select("row_id", F.inline("proposals"))
    spans = one.select("row_id", "generator", "gaps", F.posexplode("spans").alias("at", "span")).select(
        "row_id", "generator", "at", "span",
        F.element_at("gaps", F.col("at") + 1).alias("gap"),
        F.element_at("gaps", F.col("at") + 2)["head"].alias("after"),
    )
    so_far = Window.partitionBy("row_id", "generator").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap")["size"] + F.length("span")).over(so_far)
    kinds = F.array(*[F.lit(k) for k, _ in GENERATORS])
    placed = spans.withColumns({"end": end, "kind": F.element_at(kinds, F.col("generator") + 1), "before": F.col("gap")["tail"]})
    return _with_span_features(placed).withColumns(
        {
            "start": F.col("end") - F.length("span"),
            "kind_no": F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int"),
            "checked": (F.col("generator") < len(KINDS)) & _passes(F.col("kind"), F.col("span")),
            "speaks_for": F.col("before").rlike(FOR_WORDS).cast("int"),
            "speaks_against": F.col("before").rlike(AGAINST_WORDS).cast("int"),
            "joined_before": F.col("before").rlike(r"[^\s(\[\"'|:;,]$").cast("int"),
            "joined_after": F.col("after").rlike(r"^[^\s)\]\"'|:;,.!?]").cast("int"),
        }
    )


FEATURES = ["kind_no", "n_chars", "n_digits", "n_different", "n_signs", "sums_up", "speaks_for", "speaks_against", "joined_before", "joined_after"]


def _examples(candidates: DataFrame) -> DataFrame:
    """What the trees learn from: every candidate of a checked form, and the checked ones rewritten.

    Candidates that look the same to the trees are one row, whose ``weight`` is
    their number, so the rows stay few however many documents there are.
    """
    known = candidates.filter(F.col("generator") < len(KINDS)).withColumns({"rewritten": F.lit(False), "label": F.col("checked").cast("double")})
    loose = known.filter("checked").withColumns({"span": _disguised(F.col("kind"), F.col("span")), "rewritten": F.lit(True)})
    return known.unionByName(_with_span_features(loose)).groupBy("kind", "rewritten", "label", *FEATURES).agg(
        F.count("*").cast("double").alias("weight")
    )


def _limits(rewritten: DataFrame) -> DataFrame:
    """For each kind the score that ``KEPT_SHARE`` of all rewritten spans reach."""
    by_score = rewritten.groupBy("kind", "score").agg(F.sum("weight").alias("weight"))
    kind = Window.partitionBy("kind")
    reached = F.sum("weight").over(kind.orderBy(F.desc("score"))) >= KEPT_SHARE * F.sum("weight").over(kind)
    return by_score.select("kind", "score", reached.alias("reached")).filter("reached").groupBy("kind").agg(F.max("score").alias("limit"))


def _chosen(candidates: DataFrame) -> DataFrame:
    """The checked candidates, and the others that score as high as their kind's threshold."""
    examples = _examples(candidates).checkpoint()
    if examples.select("label").distinct().count() < 2:
        return candidates.filter("checked")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=4, maxIter=8, maxBins=MOST_SPLITS, seed=5)
    model = trees.fit(vectors.transform(examples).select("features", "label", "weight"))

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(vectors.transform(rows)).withColumn("score", vector_to_array("probability")[1])

    # Where even rewritten spans look like none, a score has to speak for personal data at least.
    likely = F.col("score") >= F.greatest("limit", F.lit(0.5))
    limits = _limits(scored(examples.filter("rewritten")))
    return scored(candidates).join(F.broadcast(limits), "kind", "left").filter(F.col("checked") | likely)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Takes ``doc_id`` and ``text``.  ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` count the checked spans, and ``base_sha256`` is the digest of
    their list; ``spans`` lists all spans that were chosen.  A list has
    ``kind:start:end`` in code points, end exclusive, in order of start and
    kind, joined by commas.  Null and empty texts have no spans; repeated rows
    each get a row.  Texts are read once; only the spans found are shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", _proposals(text).alias("proposals")).checkpoint()
    candidates = _candidates(marked.filter(F.size("proposals") > 0)).checkpoint()
    place = F.struct("start", "kind_no", "end", "kind")

    def listed(places: Column) -> Column:
        return F.array_join(
            F.transform(F.array_sort(places), lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ","
        )

    per_doc = _chosen(candidates).groupBy("row_id").agg(
        *[F.count_if(F.col("checked") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        listed(F.collect_list(F.when(F.col("checked"), place))).alias("base"),
        listed(F.collect_set(place)).alias("spans"),
    )
    return marked.select("row_id", "doc_id").join(per_doc, "row_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
