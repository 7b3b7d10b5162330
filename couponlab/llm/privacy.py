"""Find and sanitise personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Other words can reveal them too: a name that only ever shares documents
with one phone number identifies it.  The corpus tells how strongly a word reveals
a value: the information that the word carries about the value, as a share of all
the information that the value holds.  Words above a threshold are generalised
or removed along with the values, wherever they occur.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponlab.llm.near_texts import near_copies
from couponlab.llm.storage import small_side, stored
from couponlab.session import materialise

# Possessive repeats keep the patterns linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))"
BEFORE, AFTER = r"(?<![\p{L}\p{N}@._%+-])", r"(?![\p{L}\p{N}@_-])"
TERM = BEFORE + r"\p{L}{2,}+" + AFTER
#: Shorter words reveal a person only as names, that is with a capital or in a script without capitals.
WORD_LENGTH = 4


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    backwards = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def find_values(texts: DataFrame) -> DataFrame:
    """Personal data in each text: row, kind (place in KINDS), start, end, value.

    Matches of a kind are the leftmost that do not overlap; failing ones are
    dropped.  Positions are code points, ends exclusive.
    """
    pieces = {f"_rest_{k}": F.split("text", p, -1) for k, p in PATTERNS.items()}
    found = {f"_found_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()}

    def around(kind: str, number: int) -> Column:
        rest = F.col(f"_rest_{kind}")

        def entry(value: Column, i: Column) -> Column:
            return F.struct(F.lit(number).alias("kind"), i.alias("i"), F.char_length(F.get(rest, i)).alias("gap"), value.alias("value"))

        return F.transform(f"_found_{kind}", entry)

    size = F.char_length("value")
    order = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    hits = (texts.withColumns(pieces | found)
            .select("row", F.explode(F.concat(*[around(k, n) for n, k in enumerate(PATTERNS)])).alias("hit"))
            .select("row", "hit.*").dropDuplicates(["row", "kind", "i"])
            .withColumn("end", F.sum(F.col("gap") + size).over(order)))
    digits = F.regexp_replace("value", "[^0-9]", "")
    count = F.char_length(digits)
    valid = (F.when(F.col("kind") == KINDS.index("ip"), F.col("value").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
             .when(F.col("kind") == KINDS.index("card"), F.when(count.between(16, 19), _luhn(digits)).otherwise(False))
             .when(F.col("kind") == KINDS.index("phone"), count.between(8, 15)).otherwise(True))
    return hits.where(valid).select("row", "kind", (F.col("end") - size).alias("start"), "end",
                                    F.when(F.col("kind") < 2, F.lower("value")).otherwise(digits).alias("value"))


def distinct_rows(texts: DataFrame) -> DataFrame:
    """``texts`` with each ``row`` once.

    Rows are told apart by their number, and only texts that repeat are brought
    together.  All others stay where they are read.
    """
    repeated = stored(texts.groupBy("row").count().where("count > 1").select("row"), "repeated")
    once = stored(texts.join(repeated, "row", "left_semi").dropDuplicates(["row"]), "once")
    return texts.join(repeated, "row", "left_anti").unionByName(once)


def _words(texts: DataFrame) -> DataFrame:
    """Different words of each text: row, term."""
    return texts.select("row", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))


def revealing_terms(texts: DataFrame, values: DataFrame, threshold: float, together: int) -> DataFrame:
    """Terms that reveal a value, for each text that holds them: row, terms.

    A term reveals a value if their pointwise mutual information over documents,
    divided by the information of the value, reaches ``threshold``.  It is 1 if
    the term never occurs without the value.  The two must share ``together``
    documents, since a single meeting says nothing.  For the same reason near
    copies count as one document: all their words go together.  Texts are
    filtered before their words are taken, so that few words are joined.
    """
    def shared_values(held: DataFrame) -> DataFrame:
        return held.groupBy("value").agg(F.count("*").alias("value_docs")).where(F.col("value_docs") >= together)

    held = values.select("row", "value").distinct()
    sharing = stored(held.join(shared_values(held), "value").select("row").distinct(), "sharing")
    evidence = texts.join(sharing, "row", "left_semi")
    copies = stored(near_copies(evidence), "copies")
    held = held.join(copies, "row", "left_anti")
    total = float(max(texts.count() - copies.count(), 1))
    with_value = shared_values(held)
    # A term in more documents than this cannot reach the threshold, even if it is in all those of the value.
    most = F.col("value_docs") * F.pow(F.lit(total) / F.col("value_docs"), F.lit(1 - threshold)) + 1e-6
    repeated = materialise(held.join(with_value, "value").withColumn("most", most))
    limit = repeated.agg(F.max("most")).first()[0] or 0.0
    with_term = stored(_words(texts.join(copies, "row", "left_anti")).groupBy("term").agg(F.count("*").alias("term_docs"))
                       .where(F.col("term_docs").between(together, limit)), "terms")
    pairs = (_words(evidence).join(repeated, "row").groupBy("value", "term")
             .agg(F.count("*").alias("both"), F.first("value_docs").alias("value_docs")).where(F.col("both") >= together))
    surprise = -F.log(F.col("value_docs") / F.lit(total))
    revealed = F.when(surprise > 0, 1 + F.log(F.col("both") / F.col("term_docs")) / surprise).otherwise(0.0)
    telling = stored(pairs.join(with_term, "term").where(revealed >= threshold).select("term").distinct(), "telling")
    found = _words(texts).join(small_side(telling), "term").groupBy("row").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    return stored(found, "revealing")


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """All places of each text's revealing terms: row, start, end, name (capitalised)."""
    pattern = F.concat(F.lit(f"(?iu){BEFORE}(?:"), F.array_join("terms", "|"), F.lit(f"){AFTER}"))
    split = (texts.join(terms, "row").withColumn("_pattern", pattern)
             .select("row", F.split("text", F.col("_pattern"), -1).alias("rest"),
                     F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)).alias("found")))
    order = Window.partitionBy("row").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("word")
    places = (split.select("row", F.explode(F.transform("found", lambda w, i: F.struct(
        i.alias("i"), w.alias("word"), F.char_length(F.get("rest", i)).alias("gap")))).alias("hit"))
        .select("row", "hit.*").withColumn("end", F.sum(F.col("gap") + size).over(order)))
    name = F.substring("word", 1, 1).rlike(r"^[\p{Lu}\p{Lt}\p{Lo}]")
    return places.where(name | (size >= WORD_LENGTH)).select("row", (F.col("end") - size).alias("start"), "end", name.alias("name"))


def sanitise(documents: DataFrame, threshold: float = 0.9, together: int = 2) -> DataFrame:
    """Personal data and revealing words of every whole text: doc_id, spans (kind, start, end), sanitised.

    ``spans`` are sorted by kind, in the order of ``KINDS``, then start.  In
    ``sanitised`` values are replaced by their kind, capitalised revealing words
    by "[NAME]", and other revealing words are removed, in every text that holds
    them.  Where spans overlap, the first one counts; words within a value have no
    span of their own.

    Null texts count as empty.  Rows that repeat a doc_id and text get the same
    result and count once as evidence, and so do near copies.  Extra columns are ignored, and an empty
    table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    distinct = distinct_rows(texts.select("row", "text"))
    values = materialise(find_values(texts.select("row", "text")))
    terms = find_terms(distinct, revealing_terms(distinct, values, threshold, together))
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in PATTERNS])
    spans = values.select("row", "kind", "start", "end", F.get(labels, F.col("kind")).alias("label")).union(
        terms.select("row", F.lit(KINDS.index("term")), "start", "end", F.when(F.col("name"), "[NAME]").otherwise("")))
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    per_text = (spans.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0).cast("long")))
                .where((F.col("kind") < KINDS.index("term")) | (F.col("start") >= F.col("from")))
                .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("spans"),
                                    F.array_sort(F.collect_list(F.struct("start", "kind", "from", "label"))).alias("cuts"),
                                    F.max("end").alias("last")))

    def cut(part: Column) -> Column:
        kept = F.substring("text", (part["from"] + 1).cast("int"), (part["start"] - part["from"]).cast("int"))
        return F.when(part["start"] >= part["from"], F.concat(kept, part["label"])).otherwise("")

    rest = F.substring("text", (F.col("last") + 1).cast("int"), F.char_length("text"))
    clean = F.when(F.col("last").isNull(), F.col("text")).otherwise(F.concat(F.array_join(F.transform("cuts", cut), ""), rest))
    none = F.array().cast("array<struct<kind: int, start: bigint, end: bigint>>")
    return texts.join(stored(per_text, "spans"), "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"), clean.alias("sanitised"))


def as_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
