"""Finds personal data in texts, and the words near it that would still give it away, and takes both out.

Patterns find e-mail and IP addresses, card and phone numbers: the protected entities. A word that stands near one entity
again and again, and hardly anywhere else, reveals it even when the entity itself is gone. How much it reveals is the
pointwise mutual information of word and entity over the corpus, as a share of the entity's own information. Words above
one threshold are replaced by a general term, words above a higher one are removed.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantifiers that never give back keep the search linear in very long texts. A match begins at the start of a run of
# characters it could begin with, or right behind the last match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    d = _digits(value)

    def add(total: Column, i: Column) -> Column:
        x = d.substr(F.length(d) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + x - F.when(x > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(d) - 1), F.lit(0), add) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
    "card": _passes_luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _running(values: Column, combine) -> Column:
    """``values`` with each one combined with all before it, in as many passes as the length has binary digits."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def add(done: Column, step: Column) -> Column:
        back = F.pow(F.lit(2), step).cast("int")
        return F.transform(done, lambda x, i: F.when(i >= back, combine(x, F.get(done, i - back))).otherwise(x))

    return F.aggregate(steps, values, add)


def _matches(text: Column, pattern: Column, kind: Column) -> Column:
    """Spans of all matches: what lies between them tells where they are."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    ends = _running(F.zip_with(between, found, lambda gap, value: F.length(gap) + F.length(value)), lambda x, y: x + y)
    spans = F.zip_with(found, ends, lambda value, end: F.struct(
        kind.alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))).cast(_SPANS)
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))


def entity_spans(text: Column) -> Column:
    """Array of ``kind, start, end, value`` of the personal data in ``text``: by kind, then start, in characters, end exclusive."""

    def valid(kind: str) -> Column:
        return F.filter(_matches(text, F.lit(PATTERNS[kind]), F.lit(kind)), lambda s: _VALID[kind](s["value"]))

    return F.concat(*map(valid, PATTERNS))


def _entity(span: Column) -> Column:
    """The same for all spellings of an entity."""
    value = F.when(span["kind"].isin("card", "phone"), _digits(span["value"])).otherwise(F.lower(span["value"]))
    return F.concat(span["kind"], F.lit(":"), value)


def revealing_terms(texts: DataFrame, least_texts: int = 3, reach: int = 60, generalise_at: float = 0.6) -> DataFrame:
    """``entity, term, disclosure`` of words that reveal an entity, from ``texts(copy, text, spans)``.

    Counted are texts that differ, over the whole corpus. A term is a word of three or more letters, in lower case, that
    stands within ``reach`` characters of the entity in at least ``least_texts`` of them. ``disclosure`` is the share of
    the entity's information that the term gives away, at most 1.
    """
    padded = F.concat(F.lit(" "), F.col("text"), F.lit(" "))

    def beside(s: Column) -> Column:
        from_ = F.greatest(s["start"] - reach, F.lit(0))
        around = F.concat(padded.substr(from_ + 1, s["start"] - from_ + 1), F.lit("  "), padded.substr(s["end"] + 2, F.lit(reach)))
        terms = F.array_distinct(F.regexp_extract_all(F.lower(around), F.lit(r"(?<=\P{L})\p{L}{3,}+(?=\P{L})"), F.lit(0)))
        return F.struct(_entity(s).alias("entity"), terms.alias("terms"))

    near = texts.where(F.size("spans") > 0).select("copy", F.inline(F.transform("spans", beside))).distinct()
    entities = near.groupBy("entity").agg(F.countDistinct("copy").alias("n_entity")).where(F.col("n_entity") >= least_texts)
    pairs = (near.join(entities, "entity").select("entity", "n_entity", "copy", F.explode("terms").alias("term")).distinct()
             .groupBy("entity", "term").agg(F.count("*").alias("n_both"), F.first("n_entity").alias("n_entity")).where(F.col("n_both") >= least_texts))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}+"), F.lit(0)))
    once = texts.select("copy", F.array_join(words, " ").alias("words")).dropDuplicates(["copy"])  # a string takes less room than an array
    counts = once.select(F.explode(F.split("words", " ")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= least_texts)
    total = texts.agg(F.countDistinct("copy").alias("n"))
    shared = F.log2(F.col("n_both") * F.col("n") / (F.col("n_entity") * F.col("n_term")))
    own = F.log2(F.col("n") / F.col("n_entity"))
    scored = pairs.join(counts, "term").join(F.broadcast(total))  # a single row
    scored = scored.where("n > n_entity").select("entity", "term", F.least(shared / own, F.lit(1.0)).alias("disclosure"))
    return scored.where(F.col("disclosure") >= generalise_at)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_texts: int = 3, reach: int = 60,
                       generalise_at: float = 0.6, remove_at: float = 0.9) -> DataFrame:
    """``docs`` with ``spans``: personal data by kind and start, then the words that reveal it. A column of that name goes.

    The kinds are ``email``, ``ip``, ``card``, ``phone``, then ``general`` (to be generalised) and ``remove``, which are
    marked wherever they stand in a text that holds the entity, outside its other spans. NULL and empty texts have no
    spans. Rows may repeat, also their ids.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "spans"]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.struct(*kept).alias("row"), text.alias("text"))
    docs = docs.withColumns({"copy": F.xxhash64("text"), "spans": entity_spans(F.col("text"))})
    texts = docs.select("copy", "text", "spans")
    terms = revealing_terms(texts, least_texts, reach, generalise_at)
    held = texts.where(F.size("spans") > 0).select("copy", F.explode("spans").alias("s")).select("copy", _entity(F.col("s")).alias("entity")).distinct()
    by_text = (held.join(terms, "entity").groupBy("copy", "term").agg(F.max("disclosure").alias("d"))
               .groupBy("copy").agg(F.sort_array(F.collect_list(F.when(F.col("d") < remove_at, F.col("term")))).alias("_general"),
                                    F.sort_array(F.collect_list(F.when(F.col("d") >= remove_at, F.col("term")))).alias("_remove")))
    out = docs.join(by_text.withColumnRenamed("copy", "_of"), F.col("copy") == F.col("_of"), "left")

    def marked(terms: str, kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
        free = F.filter(_matches(F.col("text"), pattern, F.lit(kind)), lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
        return F.when(F.size(terms) > 0, free).otherwise(F.array().cast(_SPANS))

    return out.select("row.*", F.concat("spans", marked("_general", "general"), marked("_remove", "remove")).alias("spans"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets, revealing words by ``[WORD]`` or by nothing."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = find_personal_data(rows, "id", "text", **thresholds)
    text = F.col("text")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.withColumn("spans", ordered).withColumn("upto", _running(F.transform("spans", lambda s: s["end"]), F.greatest))

    def cut(s: Column, i: Column) -> Column:
        """The text before a span, and what stands for it. Of spans that overlap the first one names the whole."""
        at = F.when(i > 0, F.get("upto", i - 1)).otherwise(0)
        sign = F.when(s["kind"] == "remove", "").when(s["kind"] == "general", "[WORD]").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.when(s["start"] >= at, F.concat(text.substr(at + 1, s["start"] - at), sign)).otherwise("")

    clean = F.concat(F.array_join(F.transform("spans", cut), ""), text.substr(F.element_at("upto", -1) + 1, F.length(text)))
    found = found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(text))
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
