"""Detects license text by diagonal voting, using only Spark's built-in expressions.

Every word k-gram in each document is hashed and joined to the template k-grams. A k-gram at
document position ``p`` and template position ``q`` votes for the diagonal ``p - q``, the offset at
which a copy of the template would start. An inserted or deleted word shifts later votes to an
adjacent diagonal, so nearby diagonals are merged. Candidate spans with enough votes are verified by
their word-level edit distance to the template.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    flatten,
    floor,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    stack,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardstar.llm import corpus
from wardstar.llm.license_templates import create_templates_df
from wardstar.operators.joins import hint_if_small
from wardstar.storage.scratch import store

# Base code point for encoding each word as one character, so ``levenshtein`` counts word edits.
_FIRST_LETTER = 0x10000


def scan_licenses(
    documents: DataFrame, templates: DataFrame | None = None, *, gram_words: int = 3
) -> DataFrame:
    """Add ``n_words``, ``matches``, the distinct sorted ``labels`` and the best ``score``.

    ``templates`` has ``label``, ``text`` and ``min_similarity`` columns. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased. Each match has ``first_word`` and
    ``end_word`` (zero-based, end-exclusive), its template's ``label`` and ``wording``, and a
    ``similarity`` of 1 - edit distance / template word count. Templates shorter than ``gram_words``
    form a single k-gram. A template with a ``min_similarity`` of 1 matches every occurrence,
    including overlapping ones.

    Documents with no match, including null or empty text, have no labels and score 0. Duplicate
    rows get the same result. Templates with no label or no words are ignored, the rest are
    deduplicated, and a null ``min_similarity`` defaults to 1.
    """
    if templates is None:
        templates = create_templates_df(documents.sparkSession)
    templates = store(_prepare_templates(templates, gram_words))
    candidates = _find_candidates(
        _collect_diagonal_votes(documents, templates), templates
    ).groupBy("document")
    candidates = store(candidates.agg(collect_list("span").alias("spans")))

    joined, decision_col = corpus.join_decisions(documents, candidates)
    spans = col(decision_col)["spans"]
    words_col = corpus.unique_column_name(joined, "_words")
    # Skip lowercasing for documents with no candidates, since only their word count is needed.
    text = when(spans.isNull(), corpus.text()).otherwise(
        corpus.ascii_lower(corpus.text())
    )
    verified = F.filter(
        transform(spans, lambda span: _verify_candidate(col(words_col), span)),
        lambda result: result["passes"],
    )
    matches = sort_array(array_distinct(coalesce(verified["match"], array())))
    return (
        joined.withColumn(words_col, _words(text))
        .withColumns({"n_words": size(words_col).cast("long"), "matches": matches})
        .withColumn("labels", sort_array(array_distinct("matches.label")))
        .withColumn("score", coalesce(array_max("matches.similarity"), lit(0.0)))
        .drop(decision_col, words_col)
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(corpus.WORD_PATTERN), 0)


def _prepare_templates(templates: DataFrame, gram_words: int) -> DataFrame:
    """Deduplicate templates and add an ID, the k-gram ``width`` and the maximum allowed ``edits``."""
    n_words = size("words")
    max_edit_ratio = 1 - coalesce(col("min_similarity").cast("decimal(7,6)"), lit(1))
    return (
        templates.withColumn("words", _words(corpus.ascii_lower(corpus.text())))
        .filter(col("label").isNotNull() & (n_words > 0))
        .groupBy("label", "words")
        .agg(F.max(floor(max_edit_ratio * n_words)).cast("int").alias("edits"))
        .withColumn("width", least(n_words, lit(gram_words)))
        .withColumn("template", monotonically_increasing_id())
    )


def _hash_kgrams(df: DataFrame, widths: list[int], *passthrough_cols: str) -> DataFrame:
    """Hash the k-gram of each given width at every position (``place``) in ``words``."""
    max_width, n_words = max(widths), size("words")
    shifted = [
        F.slice("words", offset + 1, n_words).alias(f"word{offset}")
        for offset in range(max_width)
    ]
    windows = df.select(
        *passthrough_cols, posexplode(arrays_zip(*shifted)).alias("place", "window")
    )
    window_words = [col("window")[f"word{offset}"] for offset in range(max_width)]
    hashes = []
    for width in widths:
        hashes += [
            lit(width),
            when(window_words[width - 1].isNotNull(), xxhash64(*window_words[:width])),
        ]
    return windows.select(
        *passthrough_cols, "place", stack(lit(len(widths)), *hashes).alias("k", "gram")
    )


def _collect_diagonal_votes(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the matching template k-gram positions per document, template and diagonal."""
    widths = sorted(
        row.width for row in templates.select("width").distinct().collect()
    ) or [1]
    template_kgrams = _hash_kgrams(templates, widths, "template", "width").filter(
        "k = width AND gram IS NOT NULL"
    )
    # A k-gram repeated within a template would also vote for incorrect diagonals, so use only each
    # template's least frequent k-grams. In prose, that is nearly all of them.
    template_window = Window.partitionBy("template")
    voting_kgrams = store(
        template_kgrams.withColumn(
            "uses", count("*").over(Window.partitionBy("template", "gram"))
        )
        .withColumn("fewest", F.min("uses").over(template_window))
        .filter("uses = fewest")
        .select("gram", "template", col("place").alias("voter"))
        .withColumn("voters", count("*").over(template_window))
    )
    tokenized = documents.select(
        corpus.document_key().alias("document"),
        _words(corpus.ascii_lower(corpus.text())).alias("words"),
    )
    diagonal = col("place") - col("voter")
    return (
        _hash_kgrams(tokenized, widths, "document")
        .join(hint_if_small(voting_kgrams), "gram")
        .groupBy("document", "template", "voters", diagonal.alias("diagonal"))
        .agg(collect_set("voter").alias("votes"))
    )


def _find_candidates(votes: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge diagonals within a template's edit limit, and return the spans with enough votes.

    One edit changes at most ``width`` k-grams, so the vote threshold never rejects a span within
    the edit limit.
    """
    templates = hint_if_small(templates)
    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("edits")
    bands = (
        votes.join(templates.select("template", "edits"), "template")
        .withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy("document", "template", "voters", "band")
        .agg(
            size(array_distinct(flatten(collect_list("votes")))).alias("n_votes"),
            F.min(struct(array_min("votes"), "diagonal"))["diagonal"].alias("opening"),
            F.max(struct(array_max("votes"), "diagonal"))["diagonal"].alias("closing"),
        )
    )
    span = struct(
        greatest("opening", lit(0)).alias("first_word"),
        (col("closing") + size("words")).alias("end_word"),
        "label",
        "words",
        "edits",
    )
    candidates = bands.join(templates, "template").filter(
        "n_votes >= voters - width * edits"
    )
    return candidates.select("document", span.alias("span"))


def _verify_candidate(words: Column, span: Column) -> Column:
    """Return a struct of the candidate ``match`` and whether it ``passes`` the edit limit."""
    template_words = span["words"]
    start = span["first_word"]
    end = greatest(least(span["end_word"], size(words)), start)

    def encode_word(word: Column) -> Column:
        return lpad(F.hex(array_position(template_words, word) + _FIRST_LETTER), 8, "0")

    def encode_sequence(tokens: Column) -> Column:
        return decode(unhex(array_join(transform(tokens, encode_word), "")), "UTF-32")

    edit_distance = levenshtein(
        encode_sequence(F.slice(words, start + 1, end - start)),
        encode_sequence(template_words),
    )
    match = struct(
        start.cast("long").alias("first_word"),
        end.cast("long").alias("end_word"),
        span["label"].alias("label"),
        array_join(template_words, " ").alias("wording"),
        (1 - edit_distance / size(template_words)).alias("similarity"),
    )
    return struct(
        match.alias("match"), (edit_distance <= span["edits"]).alias("passes")
    )
