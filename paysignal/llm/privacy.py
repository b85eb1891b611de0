"""Personal data in texts, and the words that give it away.

Addresses and numbers with a fixed form (e-mail, IP, card, phone) are found by
pattern. Corpus co-occurrence then shows which words disclose them: a word's
pointwise mutual information with a protected value, as a share of the value's
own information content, is 1 when the word occurs only in documents that hold
the value. Words over ``DISCLOSURE`` are protected too, wherever such a
document has them. All of it is built-in column
functions, windows and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysignal.llm.common import WHITE, ids_and_texts, numbered, stored

#: Patterns by kind, in the order of reports. Possessive quantifiers and the
#: look-behind (a match starts a run of its characters, or where the last match
#: ended) keep the search linear in long runs without changing what is found.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a kind can't occur: most texts are passed over by it.
TELLTALE = {"email": "@", "ip": ".", "card": None, "phone": "+"}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = [*PATTERNS, "term"]

#: Share of a value's information that a word must carry to be protected with it.
DISCLOSURE = 0.8
#: Different texts in which the word and the value must meet.
SUPPORT = 2
PUNCTUATION = ".,;:!?()[]\"'"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(place % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    return (
        F.when(kind == "ip", value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(F.lit(False)))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(F.lit(True))
    )


def _matches(kind: str, text: Column) -> Column:
    """Each match with the length of the gap before it."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))

    def with_gaps(gaps: Column) -> Column:
        return F.transform(
            found,
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("i"),
                F.length(F.get(gaps, i)).alias("gap"),
                value.alias("value"),
            ),
        )

    matches = F.transform(F.array(F.split(text, PATTERNS[kind], -1)), with_gaps)[0]
    possible = text.contains(TELLTALE[kind]) if TELLTALE[kind] else F.lit(True)
    return F.when(possible & text.rlike(PATTERNS[kind]), matches)


def _numbered(docs: DataFrame) -> DataFrame:
    return numbered(ids_and_texts(docs), "row")


def find_values(docs: DataFrame) -> DataFrame:
    """Each valid address or number: ``row``, ``doc_id``, ``kind``, ``start``, ``end``, ``value``, a hash of the text.

    Positions are code points, the end exclusive. A row without any has one
    row here with a null kind. Null texts count as empty.
    """
    texts = _numbered(docs).withColumn("text_hash", F.xxhash64("text"))
    kinds = F.array(*[F.coalesce(_matches(k, F.col("text")), F.array()) for k in PATTERNS])
    matches = texts.select("row", "doc_id", "text_hash", F.explode_outer(F.flatten(kinds)).alias("m"))
    matches = matches.select("row", "doc_id", "text_hash", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    valid = F.col("kind").isNotNull() & _is_valid(F.col("kind"), F.col("value"))
    return (
        matches.withColumn("end", end)
        .withColumn("kind", F.when(valid, F.col("kind")))
        .select("row", "doc_id", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "text_hash")
    )


def _term(word: Column) -> Column:
    return F.lower(F.btrim(word, F.lit(PUNCTUATION)))


def _own_terms(text: Column) -> Column:
    return F.array_distinct(F.transform(F.split(text, f"{WHITE}+"), _term))


def shared_values(values: DataFrame) -> DataFrame:
    """``row``, ``text_hash`` and ``entity`` of values in several texts, with their number ``n_entity``.

    Copies of a text count once. No word can be tied to the other values.
    """
    own = F.when(F.col("kind") == "email", F.lower("value")).otherwise(_digits(F.col("value")))
    held = values.where("kind is not null").select("row", "text_hash", F.concat_ws(":", "kind", own).alias("entity")).distinct()
    texts = held.select("entity", "text_hash").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    return held.join(texts.where(F.col("n_entity") >= SUPPORT), "entity")


def disclosing_terms(docs: DataFrame, texts: DataFrame, held: DataFrame) -> DataFrame:
    """``row`` and ``term`` of the words that give away a value of the same document.

    ``held`` are the shared values and ``texts`` the documents with any. Words
    with digits are left to the patterns.
    """
    total = F.lit(float(docs.count()))
    information = F.log2(total / F.col("n_entity"))
    everywhere = (
        ids_and_texts(docs)
        .select(F.explode(_own_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
        .where((F.col("n_term") >= SUPPORT) & F.col("term").rlike("^[^0-9@+]{3,}$"))
    )
    # A word this frequent discloses no value, even if it is in every text that holds the value.
    rare = F.log2(total / F.col("n_term")) >= DISCLOSURE * information
    most = held.agg(F.max("n_entity").alias("n_entity"))
    known = everywhere.join(F.broadcast(most), rare).drop("n_entity")
    beside = texts.select("row", F.explode(_own_terms(F.col("text"))).alias("term")).join(known, "term")
    pairs = stored(beside.join(held, "row").where(rare & (information > 0)), "word-value-pairs")
    shared = F.log2(total * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    together = (
        pairs.select("entity", "term", "n_entity", "n_term", "text_hash")
        .distinct()
        .groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.count("*").alias("n_both"))
        .where((F.col("n_both") >= SUPPORT) & (shared >= DISCLOSURE * information))
    )
    return pairs.join(together, ["entity", "term"], "left_semi").select("row", "term").distinct()


def find_terms(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Each place of a word that discloses a value of its document: ``row``, ``doc_id``, ``start``, ``end``."""
    held = stored(shared_values(values), "shared-values")
    texts = stored(_numbered(docs).join(held.select("row").distinct(), "row", "left_semi"), "texts-with-shared-values")
    terms = disclosing_terms(docs, texts, held).groupBy("row").agg(F.collect_set("term").alias("terms"))
    words = texts.join(terms, "row").select("row", "doc_id", "terms", F.posexplode(F.split("text", WHITE)).alias("i", "word"))
    bare = F.ltrim("word", F.lit(PUNCTUATION))
    words = words.select(
        "row",
        "doc_id",
        "i",
        F.array_contains("terms", _term(F.col("word"))).alias("discloses"),
        (F.length("word") + 1).alias("step"),
        F.length(bare).alias("from_end"),
        F.length(F.btrim("word", F.lit(PUNCTUATION))).alias("size"),
    )
    so_far = Window.partitionBy("row").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("next") - 1 - F.col("from_end")
    return (
        words.withColumn("next", F.sum("step").over(so_far))
        .where("discloses")
        .select("row", "doc_id", start.alias("start"), (start + F.col("size")).alias("end"))
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``row``, ``doc_id`` and ``spans``, an array of (rank of kind, kind, start, end).

    Spans come by kind in the order of ``KINDS``, then by start. Empty and
    null texts have none; repeated rows are reported each. ``docs`` must be a
    stored table: rows are matched by position.
    """
    values = stored(find_values(docs), "personal-values")
    terms = find_terms(docs, values).withColumn("kind", F.lit("term"))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    return (
        values.select("row", "doc_id", "kind", "start", "end")
        .unionByName(terms)
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.sort_array(
                F.collect_set(F.when(F.col("kind").isNotNull(), F.struct(rank.alias("rank"), "kind", "start", "end")))
            ).alias("spans"),
        )
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first is named."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def replace(done: Column, span: Column) -> Column:
        between = F.substring(text, (done.at + 1).cast("int"), (span.start - done.at).cast("int"))
        hidden = F.concat(done.out, between, F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.struct(
            F.greatest(done.at, span.end).alias("at"), F.when(span.start >= done.at, hidden).otherwise(done.out).alias("out")
        )

    return F.aggregate(
        by_start, start, replace, lambda done: F.concat(done.out, F.substring(text, (done.at + 1).cast("int"), F.length(text)))
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the words that disclose it generalised in ``text``.

    ``docs`` must be a stored table: rows are matched by position.
    """
    position, found = "_position_in_table", "_personal_spans"
    spans = personal_data(docs).where(F.size("spans") > 0).select(F.col("row").alias(position), F.col("spans").alias(found))
    tagged = numbered(docs, position).join(spans, position, "left")
    hidden = F.when(F.col(found).isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col(found)))
    return tagged.withColumn("text", hidden).drop(position, found)
