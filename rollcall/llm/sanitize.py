"""Removal of personal data and of terms that give it away.

Patterns find the protected entities: e-mail addresses, IP addresses, payment
card numbers and phone numbers.  A name or job title next to an address can
disclose it as well as the address itself.  How strongly a term does so is
measured in information: an entity e carries IC(e) = -log2 p(e), and a term t
seen near it gives away PMI(t, e) = log2 p(e | t) - log2 p(e) of that, with
probabilities from co-occurrence in the whole corpus.  Terms that give away at
least the share ``DISCLOSURE`` of an entity's information are removed wherever
they occur.

Copies of a text prove nothing about a term, so each distinct surrounding of
an entity counts once.  Probabilities are shares of documents, and a term needs
``SUPPORT`` documents that have it near the entity.

Everything is built-in DataFrame functions.  Positions are in code points, end
exclusive.

Defined results: a null or empty text has no spans, and sanitising keeps it as
it is.  Rows with equal doc_id are searched each for the terms of all of them.
Other columns are kept by ``sanitize`` and ignored by ``find_spans``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_path

# Possessive repeats and look-behinds keep the search linear on long runs of one character class.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Whole runs of digits with single separators, if they have 14 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
MARKS = {"email": "@", "phone": "+"}
IP = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$"
SURROUNDING = 60
SUPPORT = 3
DISCLOSURE = 0.9
TERM = r"\p{L}{3,}"
# In a surrounding, whose outer characters only show where words are cut.
WHOLE_TERM = r"(?<=\P{L})\p{L}{3,}+(?=\P{L})"
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def worth(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(IP)
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: Column) -> Column:
    """Leftmost, non-overlapping matches with their places; the text between them gives the distances."""
    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def placed(found: Column) -> Column:
        pairs = F.zip_with(found["values"], F.slice(found["between"], F.lit(1), F.size(found["values"])),
                           lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(pairs, start, add, lambda state: state["spans"])

    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("between"))
    spans = F.filter(F.flatten(F.transform(F.array(found), placed)), lambda span: _valid(kind, span["value"]))
    # Most texts have no match and pay for one search only.
    likely = text.contains(MARKS[kind]) & text.rlike(PATTERNS[kind]) if kind in MARKS else F.regexp_like(text, pattern)
    return F.when(likely, spans).otherwise(F.array().cast(_SPANS))


def entity_spans(text: Column) -> Column:
    return F.concat(*(matches(text, kind, F.lit(pattern)) for kind, pattern in PATTERNS.items()))


def disclosing_terms(texts: DataFrame, support: int = SUPPORT, disclosure: float = DISCLOSURE) -> DataFrame:
    """For each document, the terms in it that give away an entity (columns doc_id, terms)."""
    spark = texts.sparkSession
    padded = F.concat(F.lit(" "), "text", F.lit(" "))
    near = (texts.select("doc_id", padded.alias("padded"), F.explode(entity_spans(F.col("text"))).alias("span"))
            .select("doc_id", F.concat_ws(":", "span.kind", F.lower("span.value")).alias("entity"),
                    F.lower(F.substring("padded", F.greatest(F.lit(1), F.col("span.start") - SURROUNDING + 1),
                                        F.least(F.lit(SURROUNDING), F.col("span.start")) + 2)).alias("before"),
                    F.lower(F.substring("padded", F.col("span.end") + 1, F.lit(SURROUNDING + 2))).alias("after"))
            .groupBy("entity", "before", "after").agg(F.min("doc_id").alias("doc_id")))
    path = work_path(spark, "entity-surroundings")
    near.write.parquet(path)
    near = spark.read.parquet(path)
    documents = max(texts.count(), 1)

    def discloses(occurrences: str) -> Column:
        information = -F.log2(F.col("entity_count") / F.lit(documents))
        given_away = F.log2(F.least(F.lit(1.0), F.col("together") / F.col(occurrences))) + information
        return (information > 0) & (given_away >= disclosure * information)

    entities = near.groupBy("entity").agg(F.count_distinct("doc_id").alias("entity_count")).filter(F.col("entity_count") >= support)
    whole = (F.regexp_extract_all(side, F.lit(WHOLE_TERM), F.lit(0)) for side in ("before", "after"))
    terms = near.select("entity", "doc_id", F.explode(F.array_union(*whole)).alias("term"))
    together = terms.groupBy("entity", "term").agg(F.count_distinct("doc_id").alias("together")).filter(F.col("together") >= support)
    # A term occurs in all documents where it stands near entities, so common words drop out here.
    nearby = terms.groupBy("term").agg(F.greatest(F.lit(1), F.count_distinct("doc_id")).alias("nearby"))
    pairs = together.join(entities, "entity").join(nearby, "term").filter(discloses("nearby"))
    path = work_path(spark, "entity-terms")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)

    words = texts.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    path = work_path(spark, "term-documents")
    words.join(pairs.select("term").distinct(), "term").write.parquet(path)
    occurrences = spark.read.parquet(path)
    counts = occurrences.groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    strong = pairs.join(counts, "term").filter(discloses("term_count")).select("term").distinct()
    path = work_path(spark, "disclosing-terms")
    occurrences.join(strong, "term").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms")).write.parquet(path)
    return spark.read.parquet(path)


def with_spans(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, its ``text`` and ``spans``: start, kind, end and value of all findings by place."""
    docs = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    terms = disclosing_terms(docs.select("doc_id", "text")).select(F.col("doc_id").alias("terms_of"), "terms")
    # The table of terms is written, so Spark knows its size and sends it whole only when that is small.
    joined = docs.join(terms, F.col("doc_id") == F.col("terms_of"), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    of_terms = F.when(F.col("terms").isNotNull(), matches(text, "term", pattern)).otherwise(F.array().cast(_SPANS))
    return joined.select("row", "text", F.array_sort(F.concat(entity_spans(text), of_terms)).alias("spans"))


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by its kind in brackets."""
    def put(state: Column, span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)), F.lit("]"))
        fresh = span["start"] >= state["at"]  # a span that begins inside the one before only extends it
        kept = F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), label)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, kept).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, put, lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text"))
    return with_spans(docs).select(*(clean.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns))


def _listed(spans: Column) -> Column:
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", name(span), span["start"], span["end"])), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document's whole text."""
    found = with_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    of_kind = lambda number: F.filter("spans", lambda span: span["kind"] == number)
    counts = [F.size(of_kind(number)).cast("long").alias(f"n_{kind}") for number, kind in enumerate(PATTERNS)]
    base = F.filter("spans", lambda span: span["kind"] < len(PATTERNS))
    return found.select("row.doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
