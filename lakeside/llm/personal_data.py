"""Personal data in texts: exact patterns, and further candidates chosen by boosted trees."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.llm.text import let
from lakeside.session import cut_lineage, read_table

#: Kinds in the order in which they are listed, with the pattern of a match. Possessive repeats and the
#: look-behinds keep the time for long runs of letters or digits in proportion to their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be worth a search.
_HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9]", "phone": "\\+[0-9]"}
#: Wider patterns, which also propose spans that look like a kind without keeping to its form.
CANDIDATES = {
    "email": r"(?<!\S)[\p{L}\p{N}._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[\p{L}\p{N}-]{1,64}+\x20?(?:\.|\(dot\)|\[dot\])\x20?[\p{L}\p{N}-]{1,64}+"
    # After a whole domain, a full stop and a space end the sentence.
    r"(?:(?:\x20?\.|\x20\.\x20|\x20?(?:\(dot\)|\[dot\])\x20?)[\p{L}\p{N}-]{1,64}+)*+",
    "card": r"(?<![\p{L}\p{N}+])[0-9]{3,6}+(?:[\x20./-]{1,3}[0-9]{2,7}+){2,4}+(?![\p{L}\p{N}])",
    # Up to 15 digits in groups of any size, or in none; a longer run is cut between groups.
    "phone": r"(?<![\p{L}\p{N}+])\(?[0-9](?:[\x20()./-]{0,3}[0-9]){5,14}(?![\p{L}\p{N}])",
}
_HINTS_WIDE = {"email": r"@|\(at\)|\[at\]", "card": "[0-9]{3}", "phone": r"[0-9](?:[\x20()./-]{0,3}[0-9]){5}"}

#: Code points of context on either side of a candidate.
_CONTEXT = 40
_NEAR = {
    "says_phone": r"(?i)\b(?:tel|telefon|teléfono|téléphone|phone|call|appele[rz]|fax|mobile|móvil|handy|whatsapp|sms|text me|dial|ring)\b",
    "says_card": r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|carte|tarjeta|paid with|cvv|cvc)\b",
    "says_mail": r"(?i)\b(?:e-?mail|mail|write|contact|reach|address|correo|courriel|schreib\w*)\b",
    "says_number": r"(?i)\b(?:order|invoice|isbn|issn|version|ticket|serial|part|sku|item|ref|reference|page|pages|build|lot|scores?|year)\b",
}
#: Dates, decimal numbers and pairs of years, which are digit groups too.
_DATED = (
    r"^(?:(?:19|20)[0-9]{2}[\x20./-]+[0-9]{1,2}[\x20./-]+[0-9]{1,2}|[0-9]{1,2}[\x20./-]+[0-9]{1,2}[\x20./-]+(?:19|20)[0-9]{2}"
    r"|[0-9]+\.[0-9]+|(?:19|20)[0-9]{2}[\x20./-]+(?:19|20)[0-9]{2}|(?:19|20)[0-9]{6})(?:[^0-9].*)?$"
)
FEATURES = (
    "digits", "length", "groups", "luhn", "parenthesis", "slashes", "trunk", "dated", "is_email", "is_card", "is_phone", *_NEAR
)

#: Made-up examples that the trees learn from: kind, text before, candidate, text after, and 1 for personal data.
EXAMPLES = [
    ("email", "you can reach me by mail: ", "jane (at) example (dot) org", " until noon", 1),
    ("email", "contact ", "j.doe[at]example.com", " for keys", 1),
    ("email", "write to ", "jörg@example.de", " please", 1),
    ("email", "my e-mail is ", "sam @ example.org", "", 1),
    ("email", "courriel ", "zoé(at)example.fr", ".", 1),
    ("email", "we met ", "ana (at) example.net", " and talked", 1),
    ("email", "sold five ", "apples @ 3.50", " each", 0),
    ("email", "the lot was ", "12 @ 4.25", " in total", 0),
    ("email", "build ", "tool@1.2.3", " is out", 0),
    ("email", "version ", "pkg@10.0.1", " of it", 0),
    ("phone", "call me on ", "(555) 010-0199", " after six", 1),
    ("phone", "tel ", "030 555 01 99", " office", 1),
    ("phone", "phone: ", "555-010-0123", "", 1),
    ("phone", "my mobile ", "0170 555 0102", " is new", 1),
    ("phone", "fax ", "(030) 5550-104", ".", 1),
    ("phone", "teléfono ", "0034 555 01 07", "", 1),
    ("phone", "dial ", "001 555 010 0108", " now", 1),
    ("phone", "appelez le ", "06 12 34 56 78", " ce soir", 1),
    ("phone", "téléphone ", "01.23.45.67.89", "", 1),
    ("phone", "we met and ", "06 98 76 54 32", " is mine", 1),
    ("phone", "mobile ", "0170 5550102", " from noon", 1),
    ("phone", "he wrote down ", "0170 5550108", " for me", 1),
    ("phone", "tel ", "(030) 5550104", " office", 1),
    ("phone", "we are at ", "(030) 5550109", " all day", 1),
    ("phone", "call ", "555-0123", " after six", 1),
    ("phone", "phone ", "5550123", "", 1),
    ("phone", "sms ", "01705550102", " any time", 1),
    ("phone", "it says ", "01705550107", " on the door", 1),
    ("phone", "ring ", "5550100123", " twice", 1),
    ("phone", "our shop ", "(415) 555-0142", "", 1),
    ("phone", "the front desk ", "(020) 7946 0018", " is open daily", 1),
    ("phone", "head office: ", "212-555-0187", ", second floor", 1),
    ("phone", "anna, ", "0171 5550166", ", is in on mondays", 1),
    ("phone", "the order ", "100 2000 300", " was sent", 0),
    ("phone", "order ", "5550123", " was sent", 0),
    ("phone", "invoice ", "0170555010", " is due", 0),
    ("phone", "ticket ", "06 12 34 56 78", " is closed", 0),
    ("phone", "they sold ", "5550123", " of them", 0),
    ("phone", "it took ", "1234567890", " steps", 0),
    ("phone", "rows ", "12 34 56 78 90", " of the table", 0),
    ("phone", "scores were ", "555-0123", " then", 0),
    ("phone", "born on ", "05.11.2024", " at noon", 0),
    ("phone", "call me on ", "2024-11-05", " at noon", 0),
    ("phone", "call before ", "05/11/2024", " please", 0),
    ("phone", "from ", "1999-2004", " onwards", 0),
    ("phone", "the ratio is ", "3.14159265", " or so", 0),
    ("phone", "as of ", "20241105", " it holds", 0),
    ("phone", "invoice ", "001 2024 115", " is due", 0),
    ("phone", "isbn ", "978 0306 40615", " in print", 0),
    ("phone", "ref ", "555-010-0123", " closed", 0),
    ("phone", "it counted ", "120 340 560", " grains", 0),
    ("phone", "about ", "300 400 500", " of them", 0),
    ("phone", "between ", "100/200/300", " and more", 0),
    ("phone", "on ", "012 2024 11", " it rained", 0),
    ("card", "paid with card ", "4111 / 1111 / 1111 / 1111", " today", 1),
    ("card", "visa ", "4111.1111.1111.1111", " expires soon", 1),
    ("card", "credit card ", "5500  0000  0000  0004", "", 1),
    ("card", "tarjeta ", "3400.000000.00009", ".", 1),
    ("card", "my card: ", "4012.8888.8888.1881", " cvv", 1),
    ("card", "serial ", "4111.1111.1111.1112", " on the back", 0),
    ("card", "part ", "5500.1234.9876.0001", " fits", 0),
    ("card", "the sum ", "1000.2000.3000", " is large", 0),
    ("card", "order ", "2024/11/05/1234", " was sent", 0),
    ("card", "from ", "1999/2000/2001", " onwards", 0),
    ("card", "he noted ", "7000 / 6000 / 5000", " and left", 0),
]

#: Made-up examples that the trees never see: they set the score from which a candidate of a kind is redacted.
CALIBRATION = [
    ("email", "ask ", "maria [at] example [dot] net", " for it", 1),
    ("email", "send it to ", "office(at)example.org", " by friday", 1),
    ("email", "from ", "zoë.k@example.com", "", 1),
    ("email", "her address: ", "li @ example.net", ".", 1),
    ("email", "see you ", "monday @ noon.sharp", "", 0),
    ("email", "we met ", "lunch @ pier.nine", " again", 0),
    ("phone", "Our office ", "(212) 555-0134", "", 1),
    ("phone", "call ", "020 7946 0991", " after lunch", 1),
    ("phone", "handy ", "0151 55501234", "", 1),
    ("phone", "tél ", "01 99 00 12 34", " le soir", 1),
    ("phone", "dr. smith ", "(617) 555-0119", " by appointment", 1),
    ("phone", "text me: ", "5550119", "", 1),
    ("phone", "reception ", "030 5550177", " until six", 1),
    ("phone", "order ", "212 555 0134", " has shipped", 0),
    ("phone", "isbn ", "0 306 40615 2", "", 0),
    ("phone", "on ", "12.03.2021", " it closed", 0),
    ("phone", "version ", "10.4.2.118", " is out", 0),
    ("phone", "sums of ", "120 000 000", " were paid", 0),
    ("phone", "pages ", "100-104-108", " are missing", 0),
    ("phone", "the years ", "1990-1995", " were dry", 0),
    ("phone", "item ", "4455667", " is sold out", 0),
    ("phone", "a total of ", "1234567", " people", 0),
    ("card", "charge my visa ", "4111 / 1111 / 1111 / 1111", "", 1),
    ("card", "mastercard ", "5555.5555.5555.4444", " please", 1),
    ("card", "my card is ", "3782-822463-10005 ", "", 1),
    ("card", "serial ", "1234.5678.9012.3456", "", 0),
    ("card", "lots ", "1000 / 2000 / 3000", " were sold", 0),
    ("card", "on ", "2021/03/12/0900", " it began", 0),
]


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def value(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))
    return (F.length(digits) > 0) & (F.aggregate(F.transform(places, value), F.lit(0), lambda a, x: a + x) % 10 == 0)


def _valid(kind: str, span: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return span.rlike(f"^{part}(?:\\.{part}){{3}}$")
    n = F.length(_digits(span))
    if kind == "card":
        return F.when(n.between(14, 19), passes_luhn(_digits(span))).otherwise(False)
    return n.between(10, 15)


def _starts(steps: Column, block: int = 64) -> Column:
    """Where each match starts, from the `gap` before it and its `size`.

    Arrays can only grow by copying, so sums run over blocks of matches first,
    then over the blocks.
    """

    def running(of: Column, first: Callable[[Column], Column], whole: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        grow = lambda a, x: F.struct((a["at"] + whole(x)).alias("at"), F.array_append(a["starts"], a["at"] + first(x)).alias("starts"))
        return F.aggregate(of, start, grow)

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(steps) - 1, F.lit(0)) / block).cast("int")),
        lambda k: running(F.slice(steps, k * block + 1, F.lit(block)), lambda x: x["gap"], lambda x: x["gap"] + x["size"]),
    )
    return let(
        blocks,
        lambda each: F.flatten(
            F.zip_with(
                each,
                running(each, lambda x: F.lit(0), lambda x: x["at"])["starts"],
                lambda x, before: F.transform(x["starts"], lambda at: at + before),
            )
        ),
    )


def located(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Matches of `pattern`, leftmost and without overlaps, as structs with start and end in code points.

    The pieces between the matches give the places, and the context.
    """

    def spans(pieces: Column) -> Column:
        def place(found: Column) -> Column:
            steps = F.transform(found, lambda x, k: F.struct(F.length(pieces[k]).alias("gap"), F.length(x).alias("size")))
            return F.zip_with(
                F.transform(
                    found,
                    lambda x, k: F.struct(
                        x.alias("span"),
                        F.right(pieces[k], F.lit(_CONTEXT)).alias("before"),
                        F.left(pieces[k + 1], F.lit(_CONTEXT)).alias("after"),
                    ),
                ),
                _starts(steps),
                lambda x, at: F.struct(
                    F.lit(kind).alias("kind"),
                    at.alias("start"),
                    (at + F.length(x["span"])).alias("end"),
                    x["span"].alias("span"),
                    x["before"].alias("before"),
                    x["after"].alias("after"),
                ),
            )

        return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)

    none = F.array().cast("array<struct<kind:string,start:int,end:int,span:string,before:string,after:string>>")
    return F.when(text.rlike(hint), let(F.split(text, pattern, -1), spans)).otherwise(none)


def _exact(text: Column, kind: str) -> Column:
    """Matches of a kind's pattern that also keep to its other rules."""
    found = F.filter(located(text, kind, PATTERNS[kind], _HINTS[kind]), lambda x: _valid(kind, x["span"]))
    return F.transform(found, lambda x: F.struct(x["kind"], x["start"], x["end"]))


def _with_features(candidates: DataFrame) -> DataFrame:
    span, around = F.col("span"), F.concat_ws(" ", "before", "after")
    return candidates.withColumns(
        {
            "digits": F.length(_digits(span)).cast("double"),
            "length": F.length(span).cast("double"),
            "groups": F.regexp_count(span, F.lit("[0-9]+")).cast("double"),
            "luhn": passes_luhn(_digits(span)).cast("double"),
            "parenthesis": span.contains("(").cast("double"),
            "slashes": span.contains("/").cast("double"),
            "trunk": (span.rlike("^\\(?0") & F.length(_digits(span)).between(9, 15)).cast("double"),
            "dated": span.rlike(_DATED).cast("double"),
            **{f"is_{k}": (F.col("kind") == k).cast("double") for k in ("email", "card", "phone")},
            **{name: around.rlike(words).cast("double") for name, words in _NEAR.items()},
        }
    )


def fit_candidate_model(spark: SparkSession) -> tuple[PipelineModel, dict[str, float]]:
    """Boosted trees for `EXAMPLES`, and for each kind the score from which a candidate is redacted.

    That is the score with the best balance of precision and recall (F1) on the
    rows of `CALIBRATION`, on ties the lowest.
    """

    def measured(rows: list[tuple]) -> DataFrame:
        return _with_features(spark.createDataFrame(rows, "kind string, before string, span string, after string, label int")).coalesce(1)

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(assembler.transform(cut_lineage(measured(EXAMPLES))))
    model = PipelineModel([assembler, trees])
    judged = model.transform(measured(CALIBRATION)).select("kind", "label", _score().alias("score"))
    # F1 is twice the found over the sum of the redacted and the wanted.
    f1 = """2 * sum(label) OVER (PARTITION BY kind ORDER BY score DESC)
        / (count(*) OVER (PARTITION BY kind ORDER BY score DESC) + sum(label) OVER (PARTITION BY kind))"""
    best = judged.withColumn("f1", F.expr(f1)).groupBy("kind").agg(F.max(F.struct("f1", -F.col("score"))).alias("best"))
    least = {r["kind"]: -r["best"][1] for r in best.collect()}
    return model, {kind: least.get(kind, 1.0) for kind in CANDIDATES}


def _score() -> Column:
    return vector_to_array("probability")[1]


def _below(spans: Column, key: str, value: Column, equal: bool = False) -> Column:
    """How many of `spans`, sorted by `key`, have it below `value` (or equal to it), by halving the range."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1)).cast("int"))

    def halve(range_: Column, _: Column) -> Column:
        middle = F.floor((range_["low"] + range_["high"]) / 2).cast("int")
        at = F.get(spans, middle)[key]
        before = F.coalesce((at <= value) if equal else (at < value), F.lit(False)) & (range_["low"] < range_["high"])
        return F.struct(
            F.when(before, middle + 1).otherwise(range_["low"]).alias("low"),
            F.when(before, range_["high"]).otherwise(F.least(middle, range_["high"])).alias("high"),
        )

    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve, lambda x: x["low"])


def _in_one(span: Column, spans: Column) -> Column:
    """Whether a span lies within one of `spans`, which are in order and don't overlap."""
    last = F.get(spans, _below(spans, "start", span["start"], equal=True) - 1)
    return F.coalesce(span["end"] <= last["end"], F.lit(False))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each row of `docs(doc_id, text)`.

    Returns `doc_id`, `base` and `added`, arrays of structs `kind`, `start`,
    `end` (code points, end exclusive). `base` holds what keeps to the exact
    forms: e-mail addresses, IP addresses with parts up to 255, card numbers of
    14 to 19 digits with a valid check digit, and international phone numbers
    of 10 to 15 digits. `added` holds looser forms, such as written-out
    addresses and local phone numbers: wide patterns propose overlapping spans,
    and boosted trees judge them by form and context. Of overlapping ones the
    best stays; none lies within a span of `base`, but one may reach beyond it,
    as the whole of an address of which only a part keeps to the exact form.
    NULL and empty texts have no spans.
    """
    model, least = fit_candidate_model(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    base = F.struct(*(_exact(text, kind).alias(kind) for kind in PATTERNS))
    wide = F.concat(*(located(text, k, p, _HINTS_WIDE[k]) for k, p in CANDIDATES.items()))
    searched = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.when(text.rlike("[0-9@]|at[)\\]]"), F.struct(base.alias("base"), wide.alias("wide"))).alias("found"),
        )
    )
    fresh = F.filter("found.wide", lambda x: ~reduce(or_, (_in_one(x, F.col(f"found.base.{kind}")) for kind in PATTERNS)))
    limit = reduce(lambda c, k: c.when(F.col("kind") == k, least[k]), least, F.when(F.lit(False), 1.0))
    scored = model.transform(_with_features(searched.select("row", F.inline(fresh))))
    chosen = (
        scored.withColumn("score", _score())
        .where(F.col("score") >= limit)
        .groupBy("row")
        .agg(*(F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.struct("start", "end", "score", "kind")))).alias(k) for k in CANDIDATES))
        .select("row", F.concat(*(_best(k) for k in CANDIDATES)).alias("added"))
    )
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return searched.join(chosen, "row", "left").select(
        "doc_id", F.coalesce(F.concat(*(f"found.base.{kind}" for kind in PATTERNS)), empty).alias("base"), F.coalesce("added", empty).alias("added")
    )


def _best(kind: str) -> Column:
    """The spans of a kind that overlap no better one of another kind; within a kind none overlap."""
    rank = lambda x: F.struct(x["score"], x["start"], x["end"], x["kind"])

    def beaten(x: Column, other: str) -> Column:
        spans = F.col(other)
        first = _below(spans, "end", x["start"], equal=True)
        return F.exists(F.slice(spans, first + 1, _below(spans, "start", x["end"]) - first), lambda y: rank(y) > rank(x))

    free = F.filter(kind, lambda x: ~reduce(or_, (beaten(x, other) for other in CANDIDATES if other != kind)))
    return F.transform(free, lambda x: F.struct(x["kind"], x["start"], x["end"]))


def listed(spans: Column) -> Column:
    """`kind:start:end` of all spans, comma-joined, by start and then by kind."""
    rank = lambda x: F.array_position(F.array(*map(F.lit, PATTERNS)), x["kind"])
    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"], rank(x).alias("rank"), x["end"], x["kind"])))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def run_personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all `documents`: counts by kind, a digest of the exact spans, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )
