"""Deduplicates repeated runs of lines, using only Spark's built-in expressions.

Each duplicated line is assigned an id. A unique line cannot be part of a repeated run, so unique
lines split a document into *segments* of ids. The distinct segments are indexed in one suffix
array, where suffixes that start with the same qualifying run form a contiguous interval. The
minimum longest common prefix (LCP) in that interval is the length of the shared run. Only its
first occurrence is kept.

Texts are read twice, to hash their lines and to rewrite them. Only hashes and ids are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardstar.llm import corpus
from wardstar.llm.suffix_array import get_block_bits, build_suffix_array
from wardstar.operators.joins import hint_if_small, lookup_join
from wardstar.operators.scans import with_running_aggregates
from wardstar.storage.scratch import store, stored_briefly

_TRIM_CHARS = " \t\r"


@corpus.frees_shuffles
def repeated_runs(
    documents: DataFrame, *, min_lines: int = 1, min_chars: int = 100
) -> DataFrame:
    """Return the runs to delete as ``document``, ``first_line``, ``last_line`` and ``copy_of``.

    Lines are split on line feeds and numbered from 0. Comparison ignores blank lines and leading
    or trailing spaces, tabs and carriage returns. A run qualifies once it has ``min_lines`` lines
    or ``min_chars`` characters. If a qualifying run occurs more than once, within a document or
    across documents, it is extended for as long as all its occurrences match, and all but the
    first are marked for deletion. Overlapping deletions are merged into one run, whose ``copy_of``
    is the ``doc_id`` in which its beginning first occurs. By default a single line qualifies, so
    only the first occurrence of each line is kept.

    Occurrences are ordered by ``doc_id`` (nulls first) and then by line. Documents that share an id
    are ordered by a hash of their text. Rows with the same id and text count as one document.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    segments = _find_candidate_segments(documents, min_lines, min_chars)
    sequences = store(
        segments.groupBy("symbols")
        .agg(
            count("*").alias("copies"),
            F.min(struct("document", "start", "needed")).alias("first"),
        )
        .withColumn("sequence", monotonically_increasing_id())
    )
    runs = _find_shared_runs(sequences)
    runs_by_sequence = runs.groupBy("sequence").agg(
        collect_list(struct("offset", "length", "first")).alias("runs")
    )
    segments_with_runs = segments.join(
        sequences.select("sequence", "symbols").join(runs_by_sequence, "sequence"),
        "symbols",
    )

    def is_duplicate(run: Column) -> Column:
        position = struct("document", (col("start") + run["offset"]).alias("place"))
        return run["first"] != position

    def to_line_range(run: Column) -> Column:
        return struct(
            get("lines", run["offset"]).alias("first_line"),
            get("lines", run["offset"] + run["length"] - 1).alias("last_line"),
            run["first"]["document"]["doc_id"].alias("copy_of"),
        )

    duplicate_ranges = transform(F.filter("runs", is_duplicate), to_line_range)
    return _merge_overlaps(
        segments_with_runs.select("document", inline(duplicate_ranges))
    )


def delete_repeated_runs(documents: DataFrame, **options) -> DataFrame:
    """Remove the :func:`repeated_runs` from ``text``, including any blank lines inside them.

    Adds ``n_lines`` (before deletion), ``n_deleted`` and the deleted ``runs``. Every row is kept,
    even if its text ends up empty. A text with no runs to delete is returned unchanged, and a null
    or empty text has zero lines.
    """
    run = struct("first_line", "last_line", "copy_of")
    deletions = repeated_runs(documents, **options).groupBy("document")
    deletions = store(deletions.agg(sort_array(collect_list(run)).alias("runs")))
    joined, decision_col = corpus.join_decisions(documents, deletions)
    lines_col = corpus.unique_column_name(joined, "_lines")
    lines = col(lines_col)
    runs = coalesce(col(decision_col)["runs"], array())

    deleted_indices = flatten(
        transform(runs, lambda r: sequence(r["first_line"], r["last_line"]))
    )
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), deleted_indices)
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: get(lines, i)), "\n"
    )
    columns = {
        "text": when(size(runs) > 0, deduplicated_text).otherwise(col("text")),
        "n_lines": when(corpus.text() == "", 0).otherwise(size(lines)).cast("long"),
        "n_deleted": size(deleted_indices).cast("long"),
        "runs": runs,
    }
    with_lines = joined.withColumn(lines_col, split(corpus.text(), "\n"))
    return with_lines.withColumns(columns).drop(decision_col, lines_col)


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank line's ``line`` number, non-blank index (``place``) and 128-bit hash."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("line"),
            F.length(line).alias("chars"),
            xxhash64(line).alias("high"),
            xxhash64(lit(1), line).alias("low"),
        )

    trimmed = transform(split(corpus.text(), "\n"), _trim)
    non_blank = F.filter(transform(trimmed, hash_line), lambda line: line["chars"] > 0)
    keyed = documents.select(corpus.document_key().alias("document"), "text")
    lines = keyed.select("document", posexplode(non_blank).alias("place", "found"))
    return lines.select("document", "place", "found.*")


def _trim(line: Column) -> Column:
    """Trim a line only if it is padded, since trimming a character set decodes the whole line."""
    is_padded = lit(False)
    for character in _TRIM_CHARS:
        is_padded = is_padded | line.startswith(character) | line.endswith(character)
    return when(is_padded, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _find_candidate_segments(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Materialize the maximal segments of duplicated lines that can contain a qualifying run.

    For each line, ``needed`` is the minimum length of a qualifying run that starts there.
    """
    window = Window.partitionBy("document").orderBy("place")
    min_run_length = lit(min_lines)
    for length in reversed(range(1, min_lines)):
        run_chars = F.sum("chars").over(window.rowsBetween(0, length - 1))
        min_run_length = when(run_chars >= min_chars, length).otherwise(min_run_length)
    line_struct = struct("line", "symbol", min_run_length.alias("needed"))
    segment_id = col("place") - row_number().over(window)

    with stored_briefly(_hash_lines(documents)) as lines:
        duplicate_hashes = (
            lines.groupBy("high", "low").count().filter("count > 1").drop("count")
        )
        symbols = store(
            duplicate_hashes.withColumn("symbol", monotonically_increasing_id())
        )
        return store(
            lines.join(hint_if_small(symbols), ["high", "low"])
            .drop("high", "low")
            .distinct()
            .select(
                "document",
                "place",
                segment_id.alias("stretch"),
                line_struct.alias("member"),
            )
            .groupBy("document", "stretch")
            .agg(
                F.min("place").alias("start"),
                sort_array(collect_list("member")).alias("all"),
            )
            .select(
                "document",
                "start",
                col("all.line").alias("lines"),
                col("all.symbol").alias("symbols"),
                "all.needed",
            )
            .filter(size("symbols") >= get("needed", 0))
        )


def _find_shared_runs(sequences: DataFrame) -> DataFrame:
    """Find suffixes that start with a repeated run, with its ``length`` and ``first`` occurrence."""
    suffixes, lcp_by_rank = build_suffix_array(sequences)
    origins = sequences.select("sequence", "copies", "first.*").select(
        "sequence",
        "copies",
        "document",
        "start",
        posexplode("needed").alias("offset", "needed"),
    )
    position = struct("document", (col("start") + col("offset")).alias("place"))
    # A suffix too short to qualify belongs to no interval, and the next suffix starts a new one.
    candidates = store(
        suffixes.join(origins, ["sequence", "offset"]).filter("length >= needed")
    )
    ranks = candidates.groupBy("rank").agg(
        F.min("length").alias("length"),
        F.min("needed").alias("needed"),
        F.sum("copies").alias("copies"),
        F.min(position).alias("first"),
    )
    ranks = store(ranks.join(lcp_by_rank, "rank"))

    is_interval_start = col("lcp") < col("needed")
    aggregates = {"interval": (F.max, when(is_interval_start, col("rank")))}
    ranks = with_running_aggregates(
        ranks, [], ["rank"], shiftright("rank", get_block_bits(sequences)), aggregates
    )
    intervals = ranks.groupBy("interval").agg(
        F.min(when(is_interval_start, col("length")).otherwise(col("lcp"))).alias(
            "length"
        ),
        F.sum("copies").alias("copies"),
        F.min("first").alias("first"),
    )
    repeated_intervals = intervals.filter("copies > 1")
    runs = lookup_join(
        ranks.select("rank", "interval"), repeated_intervals, ["interval"], "inner"
    )
    return candidates.select("sequence", "offset", "rank").join(runs, "rank")


def _merge_overlaps(runs: DataFrame) -> DataFrame:
    window = Window.partitionBy("document").orderBy("first_line")
    max_previous_end = F.max("last_line").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("first_line") > max_previous_end, lit(True))
    return (
        runs.withColumn("opens", is_run_start)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("document", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            min_by("copy_of", "first_line").alias("copy_of"),
        )
        .drop("run")
    )
