"""Personal data in texts: patterns, and terms that give it away.

Patterns find mail addresses, network addresses, card and phone numbers.
Removing those is not enough where a nearby term, such as a name, occurs with
one of them only: whoever reads the term knows the value.  Co-occurrence over
the whole corpus measures this.  The information that a term t gives about a
value c is log(N n(c,t) / (n(c) n(t))); as a share of log(N / n(c)), all there
is to know, it is 1 when t is never seen without c.  Terms above a threshold
are removed from the texts that hold the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import stored

#: A match starts where its first run of characters starts, or where the last
#: match ended; starting inside a run could only fail again.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
WORD = r"\p{L}[\p{L}\p{M}\p{N}]{2,}"

_SPAN = "struct<start: int, place: int, kind: string, end: int, value: string>"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_runs(size: Column, start: Column, items: str, add) -> Column:
    """A walk over positions 0 to ``size`` - 1 in runs, as ``(at, lists)``.

    ``add(at, run)`` gives ``(at, list)`` after a run of positions; ``at`` is
    carried on and the lists are collected.  Appending copies a
    list, so about as many runs as positions in a run keep this near linear.
    """
    length = F.ceil(F.sqrt(size)).cast("int")

    def walk(done: Column, first: Column) -> Column:
        run = F.sequence(first, F.least(first + length, size) - 1)
        return _bind(add(done["at"], run), lambda own: F.struct(
            own["at"].alias("at"), F.array_append(done["lists"], own["list"]).alias("lists")))

    none = F.struct(start.alias("at"), F.array().cast(f"array<array<{items}>>").alias("lists"))
    return F.aggregate(F.sequence(F.lit(0), size - 1, length), none, walk)


def matches(text: Column, pattern: Column, kind: str, valid=None) -> Column:
    """All matches as spans in code points, end exclusive, without those whose
    value is not ``valid``."""
    none = F.array().cast(f"array<{_SPAN}>")

    def spans(gaps: Column) -> Column:
        def located(values: Column) -> Column:
            def add(done: Column, i: Column) -> Column:
                value = F.get(values, i)
                start = done["at"] + F.length(F.get(gaps, i))
                end = start + F.length(value)
                span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"),
                                end.alias("end"), value.alias("value"))
                keep = F.array_append(done["list"], span)
                if valid is not None:
                    keep = F.when(valid(value), keep).otherwise(done["list"])
                return F.struct(end.alias("at"), keep.alias("list"))

            found = _in_runs(F.size(values), F.lit(0), _SPAN, lambda at, run: F.aggregate(
                run, F.struct(at.alias("at"), none.alias("list")), add))
            return F.flatten(found["lists"])

        return F.when(F.size(gaps) > 1, _bind(F.regexp_extract_all(text, pattern, F.lit(0)), located)).otherwise(none)

    return _bind(F.split(text, pattern, -1), spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether up to 20 digits pass the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 else padded, i, 1).cast("int") for i in range(1, 21)), F.lit(0))
    return total % 10 == 0


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(12, 19) & _luhn(digits)


def pattern_spans(text: Column) -> Column:
    """The spans of all patterns, by start, then kind."""
    none = F.array().cast(f"array<{_SPAN}>")
    byte = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    found = F.concat(
        F.when(text.contains("@"), matches(text, F.lit(EMAIL), "email")).otherwise(none),
        matches(text, F.lit(IP), "ip", lambda v: v.rlike(rf"^{byte}(?:\.{byte}){{3}}$")),
        matches(text, F.lit(CARD), "card", _card),
        F.when(text.contains("+"), matches(text, F.lit(PHONE), "phone", lambda v: F.length(_digits(v)).between(9, 15)))
        .otherwise(none))
    return F.array_sort(found)


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def _terms(text: Column) -> Column:
    """The different words of a lower-cased text, in order."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))


def surroundings(text: Column, spans: Column, near_chars: int) -> Column:
    """``(value, near)`` of each span: its lower-cased value, and the words that
    stand whole within ``near_chars`` characters of it."""
    letters = r"[\p{L}\p{M}\p{N}]+"

    def of_run(at: Column, run: Column) -> Column:
        def located(own: Column) -> Column:
            low = F.greatest(F.lit(0), F.get(own, F.lit(0))["start"] - near_chars - 1)
            high = F.array_max(F.transform(own, lambda s: s["end"])) + near_chars + 1
            return _bind(F.struct(low.alias("low"), F.substring(text, low + 1, high - low).alias("text")), lambda part: words(own, part))

        def words(own: Column, part: Column) -> Column:
            def near(span: Column) -> Column:
                # one character more on each side shows whether the edge cuts a word, which then does not count
                start, end = span["start"], span["end"]
                before = F.substring(part["text"], F.greatest(F.lit(1), start - near_chars) - part["low"], F.least(start, F.lit(near_chars + 1)))
                after = F.substring(part["text"], end - part["low"] + 1, F.lit(near_chars + 1))
                both = F.concat_ws(
                    " ", F.when(start > near_chars, F.regexp_replace(before, f"^{letters}", "")).otherwise(before),
                    F.when(F.length(after) > near_chars, F.regexp_replace(after, f"{letters}$", "")).otherwise(after))
                return F.struct(F.lower(span["value"]).alias("value"), _terms(F.lower(both)).alias("near"))

            return F.transform(own, near)

        return F.struct(at.alias("at"), _bind(F.transform(run, lambda i: F.get(spans, i)), located).alias("list"))

    none = F.array().cast("array<struct<value: string, near: array<string>>>")
    found = _in_runs(F.size(spans), F.lit(0), "struct<value: string, near: array<string>>", of_run)
    return F.when(F.size(spans) > 0, F.flatten(found["lists"])).otherwise(none)


def revealing_terms(docs: DataFrame, text_col: str = "text", disclosure: float = 0.95, support: int = 2,
                    near_chars: int = 60) -> DataFrame:
    """``(key, terms)``: the terms to remove from a text, for texts that have any.

    A term counts as occurring with a value when it stands within ``near_chars``
    characters of it.  All counts are of different texts, so copies of a text
    change nothing.  ``support`` is the least number of texts that must show both:
    a word seen once says nothing, as most rare words are ordinary ones.
    """
    text = F.col(text_col)
    docs = docs.where(text.isNotNull()).select(text.alias("text"), _text_key(text).alias("key"))
    found = _bind(pattern_spans(F.col("text")), lambda spans: surroundings(F.col("text"), spans, near_chars))
    held = stored(docs.select("key", F.explode(found).alias("found")).select("key", "found.*").distinct(), "surroundings")
    holds = held.select("key", "value").distinct()
    values = holds.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= support)
    pairs = stored(held.join(values, "value").select("key", "value", "n_value", F.explode("near").alias("term")).distinct()
                   .groupBy("value", "n_value", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= support), "pairs")

    # each text moves once, to meet its copies; an empty term counts the texts themselves
    terms = F.array_append(_terms(F.lower("text")), F.lit(""))
    counts = stored(docs.dropDuplicates(["key"]).select(F.explode(terms).alias("term")).groupBy("term").agg(
        F.count("*").alias("n_term")), "term-counts")
    total = F.lit(float((counts.where("term = ''").first() or (0, 1))[1]))
    told = F.log(total * F.col("n_both") / (F.col("n_value") * F.col("n_term"))) / F.log(total / F.col("n_value"))
    telling = pairs.join(counts, "term").where((total > F.col("n_value")) & (told >= disclosure)).select("value", "term")
    return holds.join(telling, "value").groupBy("key").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def annotate(docs: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """``(row, spans)`` for every row of ``docs``: the row as a struct, and all
    spans of personal data in its text by start, then kind.

    A null or empty text has no spans.  Rows may repeat and hold nulls, and
    their columns may have any names.  ``limits`` go to ``revealing_terms``.
    """
    terms = stored(revealing_terms(docs, text_col, **limits), "revealing-terms")
    rows = docs.select(F.struct("*").alias("row"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    joined = rows.withColumn("key", _text_key(text)).join(terms, "key", "left")

    def with_terms(values: Column) -> Column:
        # a term inside a value goes with it
        apart = F.filter(matches(text, pattern, "term"), lambda t: ~F.exists(
            values, lambda v: (v["start"] < t["end"]) & (t["start"] < v["end"])))
        return F.when(F.col("terms").isNotNull(), F.array_sort(F.concat(values, apart))).otherwise(values)

    return joined.select("row", _bind(pattern_spans(text), with_terms).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced: values by their kind, as in
    ``[email]``, and terms by ``[...]``.  Overlapping spans go together, under
    the name of the first."""
    def replaced(at: Column, run: Column) -> Column:
        own = F.transform(run, lambda i: F.get(spans, i))
        # a search for a place in the text starts at its run
        part = F.substring(text, at + 1, F.greatest(F.lit(0), F.array_max(F.transform(own, lambda s: s["end"])) - at))

        def filled(part: Column) -> Column:
            def add(done: Column, span: Column) -> Column:
                gap = F.substring(part, done["at"] - at + 1, span["start"] - done["at"])
                name = F.when(span["kind"] == "term", "[...]").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                                F.when(span["start"] < done["at"], done["list"])
                                .otherwise(F.array_append(done["list"], F.concat(gap, name))).alias("list"))

            return F.aggregate(own, F.struct(at.alias("at"), F.array().cast("array<string>").alias("list")), add)

        return _bind(part, filled)

    def whole(done: Column) -> Column:
        return F.concat(F.array_join(F.flatten(done["lists"]), ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, _bind(_in_runs(F.size(spans), F.lit(0), "string", replaced), whole)).otherwise(text)


def remove(docs: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with personal data taken out of its text; null texts stay null."""
    found = annotate(docs, text_col, **limits)
    clean = sanitise(F.col("row")[text_col], F.col("spans"))
    return found.select(*(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
