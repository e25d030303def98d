"""Personal identifiers in texts: those of known formats, and others that stand in the same contexts.

Identifiers of known formats are the seeds.  The words around a seed give lexical
patterns for its kind: one or two words before it, the word after it, and one on each
side.  Patterns and the identifier-like words and numbers that they surround form a
graph, which is scored in rounds: a pattern is as good as the share of its instances
that are trusted, and good patterns make all their instances trusted.  What stands in
a good pattern is then reported too, such as a phone number without a prefix.

All work is done by column expressions, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stored

KINDS = ("email", "ip", "card", "phone")
# what may stand right before and right after an identifier without being part of it
_OPENING, _CLOSING = "\"'([{<", "\"')]}>.,;:!?"

# Possessive repeats and the checks before a first character keep the search linear:
# no part of a word is tried again once the whole word has failed.
_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "word": r"(?<![^\s])[^\s0-9@]*+[0-9@][^\s]*+",
    # groups of digits with a blank between some of them
    "number": r"""(?<![^\s])["'\[{<]*+(?=[0-9().-]++\x20\(?[0-9])\(?[0-9]++(?:\)?[\x20.-]?\(?[0-9]++(?![A-Za-z]))++""",
}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit for the others."""

    def weighed(digit: Column, at: Column) -> Column:
        value = digit.cast("int") * (1 + at % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weighed)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    """Whether a match of a known format is an identifier."""
    digits = _digits(value)
    parts_fit = F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split(value, r"\."), lambda p: F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(0)) <= 255
    )
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", parts_fit)
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(F.left(digits, F.lit(19))))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(False)
    )


def _matches(docs: DataFrame) -> DataFrame:
    """All matches of all formats with their positions and ``patterns``; texts without any keep a row without a value.

    Splitting a text at a format gives the gaps between its matches, whose lengths add
    up to positions and whose outer words are the contexts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    pieces = [F.struct(F.lit(kind).alias("kind"), F.arrays_zip(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("value"), F.split(text, p).alias("gap")).alias("found")) for kind, p in _FORMATS.items()]
    searched = F.when(text.rlike("[0-9@]"), F.array(*pieces))
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = numbered.select("row", "doc_id", F.explode_outer(searched).alias("of"))
    rows = rows.select("row", "doc_id", "of.kind", F.posexplode_outer("of.found").alias("turn", "found"))
    flat = F.lower(F.translate("found.gap", "\t\n\r", "   "))
    before = F.ltrim(F.substring_index(F.rtrim(flat, F.lit(" " + _OPENING)), " ", -2))
    after = F.substring_index(F.ltrim(flat, F.lit(" " + _CLOSING)), " ", 1)
    rows = rows.where("found.value IS NOT NULL OR turn > 0 OR kind = 'word' OR kind IS NULL").select(
        "row", "doc_id", "kind", "turn", "found.value", F.length("found.gap").alias("gap"), before.alias("before"), after.alias("head")
    )
    rows = stored(rows, "identifier_matches")
    in_order = Window.partitionBy("row", "kind").orderBy("turn")
    end = F.sum(F.col("gap") + F.length("value")).over(in_order)
    rows = rows.withColumns({"end": end, "after": F.rtrim(F.lead("head", 1, "").over(in_order), F.lit(_CLOSING))})
    return rows.select("row", "doc_id", "kind", "value", _patterns("before", "after").alias("patterns"), (F.col("end") - F.length("value")).alias("start"), "end")


def _patterns(before: str, after: str) -> Column:
    """The patterns of a place between up to two words ``before`` and one ``after``."""
    last = F.substring_index(before, " ", -1)
    both = F.when((last != "") & (F.col(after) != ""), F.concat(last, F.lit(" _ "), after))
    left = F.when(last != "", F.concat(last, F.lit(" _")))
    wide = F.when(F.contains(before, F.lit(" ")), F.concat(before, F.lit(" _")))
    right = F.when(F.col(after) != "", F.concat(F.lit("_ "), after))
    return F.array_compact(F.array(left, wide, right, both))


def _fits(kind: str, value: str) -> Column:
    """Whether a value can be of a kind at all: only e-mail addresses have an @."""
    return (F.col(kind) == "email") == F.contains(value, F.lit("@"))


def _trusted_patterns(seeds: DataFrame, others: DataFrame, rounds: int, least_seeds: int, least_trust: float) -> DataFrame:
    """Patterns whose instances are mostly identifiers of one kind: ``pattern``, ``kind``, ``trust``.

    ``seeds`` has ``pattern``, ``value``, ``kind``; ``others``, the values that match no
    format, has ``pattern``, ``value``.  One instance more than there are is counted, so
    that a pattern seen a few times is never certain.
    """
    seeds, others = stored(seeds.distinct(), "identifier_seeds"), others.distinct()
    n_known = F.sum("n_seeds").over(Window.partitionBy("pattern")).alias("n_known")
    proven = seeds.groupBy("pattern", "kind").agg(F.count("*").alias("n_seeds")).select("*", n_known)
    proven = stored(proven.where(F.col("n_seeds") >= least_seeds), "identifier_contexts")
    edges = stored(others.join(proven, "pattern", "left_semi"), "identifier_edges")
    n_others = edges.groupBy("pattern").agg(F.count("*").alias("n_others"))
    n_all = F.col("n_known") + F.coalesce("n_others", F.lit(0)) + 1
    patterns = stored(proven.join(n_others, "pattern", "left").select("pattern", "kind", "n_seeds", n_all.alias("n_all")), "identifier_patterns")
    good = patterns.withColumn("trust", F.col("n_seeds") / F.col("n_all")).where(F.col("trust") >= least_trust)
    for _ in range(rounds):
        trusted = edges.join(good, "pattern").where(_fits("kind", "value")).select("value", "kind").distinct()
        gained = edges.join(trusted, "value").groupBy("pattern", "kind").agg(F.count("*").alias("gained"))
        trust = (F.col("n_seeds") + F.coalesce("gained", F.lit(0))) / F.col("n_all")
        scored = patterns.join(gained, ["pattern", "kind"], "left").withColumn("trust", trust).drop("gained")
        good = stored(scored.where(F.col("trust") >= least_trust), "identifier_trust")
    return good.select("pattern", "kind", "trust")


def _candidates(spans: DataFrame) -> DataFrame:
    """Words and numbers that may be identifiers and overlap no known one; a word that is part of a longer number is none."""
    # the identifier proper, without quotes, brackets and punctuation around it
    opened = F.when(F.col("kind") == "number", F.ltrim("value", F.lit("\"'[{<"))).otherwise(F.ltrim("value", F.lit(_OPENING)))
    bare = F.rtrim(opened, F.lit(_CLOSING))
    start = F.col("start") + F.length("value") - F.length(opened)
    like = (F.length(_digits(bare)) >= 4) | F.contains(bare, F.lit("@"))
    rest = spans.where(F.col("value").isNotNull() & (F.col("known") | like)).select(
        "row", "known", "kind", "patterns",
        F.when(F.col("known"), F.col("value")).otherwise(bare).alias("value"),
        F.when(F.col("known"), F.col("start")).otherwise(start).alias("start"),
        F.when(F.col("known"), F.col("end")).otherwise(start + F.length(bare)).alias("end"),
    )

    def overlaps(covers: Column) -> Column:
        """Whether one of ``covers`` begins no later and reaches this row, or begins later but before its end."""
        reach = F.max(F.when(covers, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
        onset = F.min(F.when(covers, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
        return F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(onset < F.col("end"), F.lit(False))

    known = F.col("known")
    rest = rest.withColumns({"taken": overlaps(known), "inside": overlaps(~known & (F.col("kind") == "number"))})
    return rest.where("NOT known AND NOT taken AND (kind = 'number' OR NOT inside)").select("row", "patterns", "value", "start", "end")


def find_identifiers(docs: DataFrame, rounds: int = 3, least_seeds: int = 3, least_trust: float = 0.8) -> DataFrame:
    """Identifiers in the whole text of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``known`` (identifiers of known
    formats) and ``found`` (these and the ones that patterns discovered), arrays of
    ``rank`` (place of the kind in ``KINDS``), ``start``, ``end`` and ``kind``, sorted.
    Positions are code points, ends exclusive.  Null text counts as empty, and repeated
    rows are searched one by one.  A pattern counts if it surrounds ``least_seeds``
    different identifiers of a kind and at least the share ``least_trust`` of its
    instances is trusted.  Discovered identifiers overlap neither each other nor known ones.
    """
    matches = _matches(docs)
    valid = F.col("value").isNotNull() & F.coalesce(_is_valid(F.col("kind"), F.col("value")), F.lit(False))
    spans = matches.withColumn("known", valid).where("known OR kind = 'word' OR (kind = 'number' AND value IS NOT NULL) OR kind IS NULL")
    spans = stored(spans, "identifier_spans")
    rest = stored(_candidates(spans), "identifier_candidates")

    seeds = spans.where("known").select(F.explode("patterns").alias("pattern"), "value", "kind")
    edges = rest.select("row", "start", "end", "value", F.explode("patterns").alias("pattern"))
    patterns = _trusted_patterns(seeds, edges.select("pattern", "value"), rounds, least_seeds, least_trust)
    new = edges.join(patterns, "pattern").where(_fits("kind", "value")).groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    new = new.select("row", F.lit(None).cast("long").alias("doc_id"), "kind", "start", "end", F.lit(False).alias("known"))

    every = spans.select("row", "doc_id", F.when(F.col("known"), F.col("kind")).alias("kind"), "start", "end", "known").unionByName(new)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct(rank.alias("rank"), "start", "end", "kind"))
    grouped = every.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(F.col("known"), span))).alias("known"), F.sort_array(F.collect_list(span)).alias("found")
    )
    return grouped.select("doc_id", "known", "found")
