"""Deduplication of repeated runs of lines using winnowing. Runs entirely in the JVM.

The minimum line hash in each ``min_lines``-line window is a fingerprint, as in Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting" (2003). Identical windows select the same
line, so no repeated run is missed, and only fingerprints are shuffled. Each is joined to its first
occurrence in the corpus, and the match is extended in both directions over the neighbouring hashes.

A line may be a whole paragraph, so every narrower window with at least ``min_words`` words is also
fingerprinted and matched in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.messages import evaluate_once
from tickloom.llm.carried import get_packed_column, unpack_row, pack_row
from tickloom.llm.skew import Salting
from tickloom.llm.words import word_count
from tickloom.sources.scratch import materialise

_ROW_KEY = ["doc_id", "text_hash"]


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    *,
    min_words: int = 51,
    drop_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from ``docs``, keeping the first occurrence.

    A run qualifies if it has at least ``min_lines`` lines or at least ``min_words`` words.

    Occurrences are ordered by ``doc_id``, then by start position in the input text. Lines are split
    on line feeds, trimmed of whitespace and compared by 64-bit hash. Blank lines are ignored when
    matching and are removed only inside a removed run. If ``count_as`` is set, that column holds
    the number of lines removed.

    All rows are kept unless ``drop_emptied`` is set, which drops rows that lose every non-blank
    line. Rows with a null text or id are unchanged. Rows with the same id and text count as one
    document; different texts with the same id are ordered by hash. Long texts are not truncated.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be positive")
    rows = docs.select(pack_row(docs), "doc_id", F.xxhash64("text").alias("text_hash"))
    text = get_packed_column(docs, "text")
    texts = rows.filter(F.col("doc_id").isNotNull()).select(
        *_ROW_KEY, text.alias("text")
    )
    hashed = materialise(_hash_lines(texts))
    duplicates = _find_repeated_runs(
        materialise(_winnow_fingerprints(hashed, min_lines)), min_lines
    )
    if min_lines > 1:
        duplicates = duplicates.union(
            _find_repeated_passages(hashed, min_lines - 1, min_words)
        )
    runs = duplicates.groupBy(*_ROW_KEY).agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )

    def to_line_numbers(run: Column) -> Column:
        return F.sequence(F.get("filled", run["first"]), F.get("filled", run["last"]))

    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "deleted"
    )
    new_text = F.array_join(
        F.transform(retained_line_numbers, lambda number: F.get("lines", number)), "\n"
    )
    column_updates = {"text": F.coalesce(new_text, text)}
    if count_as:
        column_updates[count_as] = F.zeroifnull(F.array_size("deleted"))
    edits = (
        rows.join(runs, _ROW_KEY, "left")
        .withColumn("lines", F.when(F.col("runs").isNotNull(), F.split(text, "\n")))
        .withColumn(
            "filled",
            evaluate_once(
                F.array_compact(F.transform("lines", _non_blank_line_number))
            ),
        )
        .withColumn(
            "deleted", F.array_distinct(F.flatten(F.transform("runs", to_line_numbers)))
        )
    )
    if drop_emptied:
        edits = edits.filter(
            ~F.array_size(F.array_except("filled", "deleted")).eqNullSafe(0)
        )
    return edits.select(*unpack_row(docs, column_updates))


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\v\f"))


def _non_blank_line_number(line: Column, number: Column) -> Column:
    return F.when(_trim_whitespace(line) != "", number)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Compute ``hashes`` and ``word_counts`` for the non-blank lines of each text."""
    non_blank_lines = F.array_remove(
        F.transform(F.split("text", "\n"), _trim_whitespace), ""
    )
    return texts.withColumn("filled", non_blank_lines).select(
        *_ROW_KEY,
        F.transform("filled", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("filled", word_count).alias("word_counts"),
    )


def _winnow_fingerprints(hashed: DataFrame, window_size: int) -> DataFrame:
    """Select each ``line`` whose hash is a window's rightmost minimum, ignoring blank lines.

    ``before`` and ``after`` hold the other hashes in those windows, nearest first.
    """

    def with_neighbours(line_hash: Column, line: Column) -> Column:
        before, after = (
            F.array(
                *(
                    F.get("hashes", line + direction * step)
                    for step in range(1, window_size)
                )
            )
            for direction in (-1, 1)
        )
        return F.struct(
            line_hash.alias("fingerprint"),
            line.alias("line"),
            before.cast("array<bigint>").alias("before"),
            after.cast("array<bigint>").alias("after"),
        )

    line_hash = F.col("fingerprint")
    left = _count_leading_matches(
        window_size, lambda step: F.get("before", step) >= line_hash
    )
    right = _count_leading_matches(
        window_size, lambda step: F.get("after", step) > line_hash
    )
    return (
        hashed.select(*_ROW_KEY, F.inline(F.transform("hashes", with_neighbours)))
        .filter(left + 1 + right >= window_size)
        .withColumns(
            {"before": F.slice("before", 1, left), "after": F.slice("after", 1, right)}
        )
    )


def _count_leading_matches(window_size: int, predicate) -> Column:
    """Count consecutive steps from 0 where ``predicate(step)`` holds, up to ``window_size - 1``."""
    failures = (
        F.when(~predicate(step).eqNullSafe(True), step)
        for step in range(window_size - 1)
    )
    return F.coalesce(*failures, F.lit(window_size - 1))


def _find_repeated_runs(fingerprints: DataFrame, window_size: int) -> DataFrame:
    """Return the ``first`` and ``last`` non-blank line of runs covering all duplicate windows."""

    def count_matching_lines(side: str) -> Column:
        return _count_leading_matches(
            window_size,
            lambda step: F.get(side, step) == F.get(f"earliest.{side}", step),
        )

    extended = materialise(
        _drop_first_occurrences(fingerprints, "fingerprint", "before", "after")
        .withColumn("first", F.col("line") - count_matching_lines("before"))
        .withColumn("last", F.col("line") + count_matching_lines("after"))
        .drop("earliest")
    )
    matched = extended.filter(F.col("last") - F.col("first") + 1 >= window_size)

    # A frequent line appears in many contexts. Windows that differ from its first occurrence may
    # still duplicate each other, so match them on the full window instead of comparing pairwise.
    context = F.concat(F.reverse("before"), F.array("fingerprint"), "after")
    start = F.col("line") - F.size("before") + F.col("shift")
    unmatched_windows = (
        extended.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.size(context) - window_size))
        )
        .filter((start < F.col("first")) | (start + window_size - 1 > F.col("last")))
        .select(
            *_ROW_KEY,
            start.alias("line"),
            F.slice(context, F.col("shift") + 1, window_size).alias("lines"),
        )
    )
    rematched = _drop_first_occurrences(unmatched_windows, "lines").select(
        *_ROW_KEY,
        F.col("line").alias("first"),
        (F.col("line") + window_size - 1).alias("last"),
    )
    return matched.select(*rematched.columns).union(rematched)


def _find_repeated_passages(
    hashed: DataFrame, max_lines: int, min_words: int
) -> DataFrame:
    """Return the ``first`` and ``last`` non-blank line of each duplicate passage.

    A passage is a window of at most ``max_lines`` lines with at least ``min_words`` words.
    """

    def build_windows(width: int) -> Column:
        def build_window_at(_: Column, line: Column) -> Column:
            lines = [line + step for step in range(width)]
            passage_hash = F.xxhash64(*(F.get("hashes", number) for number in lines))
            return F.when(
                sum(F.get("word_counts", number) for number in lines) >= min_words,
                F.struct(
                    passage_hash.alias("passage"),
                    line.alias("line"),
                    lines[-1].alias("last"),
                ),
            )

        return F.array_compact(F.transform("hashes", build_window_at))

    passages = hashed.select(
        *_ROW_KEY, F.inline(F.concat(*map(build_windows, range(1, max_lines + 1))))
    )
    return _drop_first_occurrences(passages, "passage").select(
        *_ROW_KEY, F.col("line").alias("first"), "last"
    )


def _drop_first_occurrences(
    positions: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Drop the first occurrence of each key and attach it to the remaining rows as ``earliest``."""
    position = F.struct(*_ROW_KEY, "line", *extra_columns)
    salting = Salting(positions.sparkSession, "doc_id", "line")
    first_occurrences = (
        positions.groupBy(key)
        .agg(
            F.min(position).alias("earliest"),
            F.count("*").alias("positions"),
            salting.salts(),
        )
        .filter(F.col("positions") > 1)
        .drop("positions")
    )
    return salting.join(positions, first_occurrences, key).filter(
        position > F.col("earliest")
    )
