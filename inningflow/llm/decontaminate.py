"""Find documents that contain benchmark questions, also with other numbers, names or units.

Texts become templates: words in one case without punctuation, with typed placeholders for
numbers, for units after a number and for names (capitalised words inside a sentence). Each run
of `window` template words is hashed twice, with names as placeholders and as plain words, so
that a copy is found in any case. Runs of nothing but numbers and units are hashed as they are
written.

A hash shared with a benchmark item says where the item would lie in the document. There it is
compared word by word: a passage counts from `min_words` words on, or as soon as it covers a
shorter item, and at least a third of its words must be unchanged. Each value of the question
must stand for one value of the document throughout, or it is another question built alike; two
names must also stay different, while numbers and units may become equal. The first word may
differ, as its capital doesn't tell whether it is a name. Items of fewer than `window` words
must occur word for word.

Built from Spark's own functions. Null texts and texts without words match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = (
    "mm", "cm", "m", "km", "inches", "feet", "miles", "mg", "g", "kg", "pounds", "ml", "l", "liters", "gallons",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "cents", "dollars", "euros", "degrees",
)
_NAME, _NUMBER, _UNIT = "\x01", "\x02", "\x03"
#: Placeholders sort before this, words after it.
_LAST = "\x1f"


def surface(text: Column) -> Column:
    """The words of a text in one case, a space apart, with names marked and numbers in one piece."""
    marked = F.regexp_replace(text, r"(?=\p{Lu})(?<=[\p{Ll}\p{N},;:]\s{1,4})", _NAME)
    whole = F.regexp_replace(marked, r"(?<=[0-9])[.,](?=[0-9])", "")
    # by way of upper case, which writes some letters as two
    return F.trim(F.lower(F.upper(F.regexp_replace(whole, rf"[^\p{{L}}\p{{M}}\p{{N}}{_NAME}]+", " "))))


def template(words: Column) -> Column:
    """The same words with placeholders for numbers and units, one for one; names stay marked."""
    numbered = F.regexp_replace(words, r"(?<![^ ])[0-9][^ ]*", _NUMBER)
    return F.regexp_replace(numbered, rf"(?<={_NUMBER} ){_NAME}?({'|'.join(UNITS)})(?![^ ])", _UNIT)


def _plain(words: Column) -> Column:
    """Array of the words without the marks of names."""
    return F.split(F.translate(words, _NAME, ""), " ")


def _named(words: Column) -> Column:
    """Array of the words with a placeholder for each name."""
    return F.split(F.regexp_replace(words, rf"{_NAME}[^ ]*", _NAME), " ")


def _windows(words: Column, size: int) -> Column:
    """Hash of every run of `size` words of an array, by position."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(size))))


def _item_keys(window: int):
    """Hashes by which the run of an item's words from a position on is found in documents."""

    def keys(at: Column) -> Column:
        asked, plain, shape = (F.slice(c, at + 1, F.lit(window)) for c in ("asked", "plain", "shape"))
        telling = lambda words: F.array_max(words) > _LAST
        rest = F.slice("shape", 2, window - 1)
        return F.array(
            F.when((F.size("asked") >= window) & telling(plain), F.xxhash64(plain)).otherwise(F.xxhash64(asked)),
            F.when((F.size("asked") >= window) & F.array_contains(shape, _NAME) & telling(shape), F.xxhash64(shape)),
            # behind other text, the first word may pass for a name
            F.when((F.size("asked") >= window) & (at == 0) & telling(rest), F.xxhash64(F.concat(F.array(F.lit(_NAME)), rest))),
        )

    return keys


def _contained(leaks: Column, words: Column, shape: Column, window: int, min_words: int) -> Column:
    """Those of the places (item_id, shift, asked, shape) where a document's words hold the item."""

    def compared(leak: Column) -> Column:
        first, n = F.greatest(-leak["shift"], F.lit(0)), F.size(leak["asked"])
        here, there = first + 1, first + leak["shift"] + 1
        cells = F.arrays_zip(
            F.slice(leak["asked"], here, n).alias("asked"), F.slice(leak["shape"], here, n).alias("kind"),
            F.slice(words, there, n).alias("found"), F.slice(shape, there, n).alias("seen"),
        )

        def judged(c: Column, i: Column) -> Column:
            free = (first + i == 0) & (c["kind"] > _LAST) & ((c["seen"] > _LAST) | (c["seen"] == _NAME))
            mark = F.when(c["asked"] == c["found"], "=").when(free, "?").when((c["kind"] <= _LAST) & (c["kind"] == c["seen"]), "~").otherwise(".")
            return F.struct(c["asked"].alias("asked"), c["found"].alias("found"), c["kind"].alias("kind"), mark.alias("mark"))

        return F.struct(leak["item_id"].alias("item_id"), n.alias("n"), F.transform(cells, judged).alias("cells"))

    def marked(leak: Column) -> Column:
        marks = F.array_join(F.transform(leak["cells"], lambda c: c["mark"]), "")
        return F.struct(leak["item_id"].alias("item_id"), leak["n"].alias("n"), leak["cells"].alias("cells"), marks.alias("marks"))

    def covered(leak: Column) -> Column:
        """Keep the words that lie in a run of at least `window` fitting ones."""
        around = lambda i: F.substring(leak["marks"], F.greatest(i + 2 - window, F.lit(1)), F.least(i + window, F.lit(2 * window - 1)))
        cells = F.filter(leak["cells"], lambda c, i: around(i).rlike(rf"[^.]{{{window}}}"))
        return F.struct(leak["item_id"].alias("item_id"), leak["n"].alias("n"), leak["marks"].alias("marks"), cells.alias("cells"))

    def holds(leak: Column) -> Column:
        runs = F.regexp_count(leak["marks"], F.lit(rf"(?=[^.]{{{window}}})"))
        same = F.size(F.filter(leak["cells"], lambda c: c["mark"] == "="))
        long = (runs + window - 1 >= F.least(leak["n"], F.lit(min_words))) & (same * 3 >= F.size(leak["cells"]))
        slots = F.filter(leak["cells"], lambda c: (c["kind"] <= _LAST) & (c["mark"] != "?"))
        return F.when(leak["n"] < window, leak["marks"] == F.repeat(F.lit("="), leak["n"])).otherwise(long & _slots_agree(slots))

    return F.filter(F.transform(F.transform(F.transform(leaks, compared), marked), covered), holds)


def _slots_agree(slots: Column) -> Column:
    """Whether each value asked for stands for one value found, and each name found for one name."""
    n_distinct = lambda cells, *fields: F.size(F.array_distinct(F.transform(cells, lambda c: F.struct(*[c[f].alias(f) for f in fields]))))
    names = F.filter(slots, lambda c: c["kind"] == _NAME)
    return (n_distinct(slots, "kind", "asked") == n_distinct(slots, "kind", "asked", "found")) & (
        n_distinct(names, "found") == n_distinct(names, "asked", "found")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13) -> DataFrame:
    """One row per row of `docs`: doc (the row as a struct) and items, the ids it contains."""
    items = (
        benchmark.select("item_id", surface(F.col("text")).alias("words")).where("words != ''")
        .select("item_id", _plain(F.col("words")).alias("asked"), template(F.col("words")).alias("typed"))
        .select("item_id", "asked", _plain(F.col("typed")).alias("plain"), _named(F.col("typed")).alias("shape"))
    )
    short = [r.n for r in items.select(F.size("asked").alias("n")).where(F.col("n") < window).distinct().collect()]  # below `window`
    places = F.sequence(F.lit(0), F.greatest(F.size("asked") - window, F.lit(0)))
    known = (
        items.select("item_id", F.posexplode(F.transform(places, _item_keys(window))).alias("item_pos", "keys"))
        .select("item_id", "item_pos", F.explode("keys").alias("h")).where("h is not null").distinct()
    )
    texts = (
        docs.select("doc_id", F.xxhash64("text").alias("body"), surface(F.col("text")).alias("words"))
        .select("doc_id", "body", "words", template(F.col("words")).alias("typed"))
    )
    values = rf"(?<![^ ])[{_NUMBER}{_UNIT}]( [{_NUMBER}{_UNIT}]){{{window - 1}}}"
    forms = texts.select(
        "doc_id", "body", _plain(F.col("typed")).alias("plain"), F.when(F.contains("typed", F.lit(_NAME)), _named(F.col("typed"))).alias("shape"),
        F.when(F.lit(bool(short)) | F.translate("typed", _NAME, "").rlike(values), _plain(F.col("words"))).alias("written"),
    )
    hashed = [_windows(F.col(c), window) for c in ("plain", "shape", "written")] + [_windows(F.col("written"), n) for n in short]
    places = (
        forms.select("doc_id", "body", F.explode(F.array(*hashed)).alias("hashes"))
        .select("doc_id", "body", F.posexplode("hashes").alias("pos", "h"))
        .join(known, "h")
        .select("doc_id", "body", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift")).distinct()
    )
    leaks = (
        places.join(items, "item_id")
        .groupBy("doc_id", "body").agg(F.collect_list(F.struct("item_id", "shift", "asked", "shape")).alias("leaks"))
        .toDF("leak_id", "leak_body", "leaks")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("body"))
    joined = rows.join(leaks, F.col("doc.doc_id").eqNullSafe(F.col("leak_id")) & (F.col("body") == F.col("leak_body")), "left")
    words = joined.select("doc", "leaks", F.when(F.col("leaks").isNotNull(), surface(F.col("doc.text"))).alias("words"))
    both = words.select("doc", "leaks", _plain(F.col("words")).alias("words"), _named(template(F.col("words"))).alias("shape"))
    hits = F.transform(_contained(F.col("leaks"), F.col("words"), F.col("shape"), window, min_words), lambda leak: leak["item_id"])
    return both.select("doc", F.coalesce(F.array_sort(F.array_distinct(hits)), F.array().cast("array<long>")).alias("items"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13) -> DataFrame:
    """The documents without benchmark passages, with their columns unchanged."""
    return find_leaks(docs, benchmark, window, min_words).where(F.size("items") == 0).select("doc.*")
