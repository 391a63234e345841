"""Deduplicate passages across a corpus using content-defined chunking of lines, entirely in Spark SQL.

A rolling hash over a document's line hashes gives each pair of adjacent lines (``seams`` in the SQL) a
value that depends only on those two lines. A chunk boundary splits any pair whose hash is a local maximum.
Inserting or deleting lines therefore does not shift other boundaries, and a passage is split at the
same positions wherever it appears.

These boundaries alone would merge the first and last lines of a passage with the surrounding text, so
short passages would never match. A boundary therefore also splits every line pair that is unique in the
corpus, since no duplicate chunk can span it. If the surrounding text is duplicated too, as in a copied
document, a passage can still be chunked differently than elsewhere. A second pass therefore checks every
non-unique line pair outside the duplicate chunks, and removes both lines if the same pair occurs earlier.

Hashes only identify candidate chunks and line pairs. Candidates are then grouped by exact content, and the
first occurrence is kept. All corpus-wide steps use map-side partial aggregation and return one row per group:
the unique line pair or the first occurrence. Lines are never join keys, so a line that appears in every
document does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, xxhash64

from snowtrawl.functions.columns import exprs, let
from snowtrawl.llm.columns import KEY, KEY_SQL, text_update_columns
from snowtrawl.plans.scratch import ScratchDir, materialise

# A line of at least this many bytes (about 35 words) also forms its own chunk, regardless of its neighbours.
LONG_LINE_BYTES = 200
# A line with more than this many words also forms its own chunk, regardless of its byte length.
PASSAGE_WORDS = 50

# Blank lines stay attached to the preceding line and are ignored when comparing lines.
_LINES_SQL = r"split(text, '\\n(?=[^\\S\\n]*\\S)')"
_STRIPPED_LINES_SQL = (
    rf"transform({_LINES_SQL}, line -> substring_index(line, '\n', 1))"
)

# Pack a chunk's first and last line indices into one bigint, so that set differences run in linear time.
_CHUNK_SQL = "shiftleft(bigint({first}), 32) + {last}"
_CHUNK_LINES_SQL = "sequence(int(shiftright(chunk, 32)), int(chunk & 4294967295L))"

_UNWRAP_EXPRS = ["element_at(box, 1) AS document", "element_at(box, 1).text AS text"]


def remove_repeated_chunks(
    documents: DataFrame, long_line_bytes: int = LONG_LINE_BYTES
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_removed_chunks`` and ``n_removed_lines``, keeping all rows.

    A passage is two or more non-blank lines, or a single line of at least ``long_line_bytes`` bytes or more
    than ``PASSAGE_WORDS`` words. Only its first occurrence is kept, ordered by ``doc_id`` (nulls last) and
    then by position. Consecutive lines removed outside whole chunks count as one chunk.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Null, empty and duplicate-free texts are returned unchanged, and a text
    with all lines removed becomes empty. Processing time is linear in text length. The two counts replace any
    existing columns with those names and all others are preserved. Empty input gives empty output.
    """
    return _unpack_documents(
        documents,
        _rewrite_documents(documents, long_line_bytes),
        "n_removed_chunks",
        "n_removed_lines",
    )


def deduplicate_lines(
    documents: DataFrame, long_line_bytes: int = LONG_LINE_BYTES, min_words: int = 1
) -> DataFrame:
    """Like ``remove_repeated_chunks``, but keep the input columns and drop rows shortened to fewer than ``min_words``."""
    is_long_enough = col("outcome.text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
    rewritten = _rewrite_documents(documents, long_line_bytes)
    return _unpack_documents(
        documents,
        rewritten.filter((col("outcome.n_removed_chunks") == 0) | is_long_enough),
    )


def _unpack_documents(
    documents: DataFrame, rewritten: DataFrame, *count_columns: str
) -> DataFrame:
    document = col("document")
    outcome = col("outcome")
    updates = text_update_columns(
        documents, outcome["text"], outcome["n_removed_chunks"] > 0, document["n_chars"]
    )
    for name, value in (
        updates | {column: outcome[column] for column in count_columns}
    ).items():
        document = document.withField(name, value)
    return rewritten.select(document.alias("document")).select("document.*")


def _rewrite_documents(documents: DataFrame, long_line_bytes: int) -> DataFrame:
    """Return each input row as a ``document`` struct, with its deduplicated text and removal counts in ``outcome``."""
    with ScratchDir(documents.sparkSession, "line-hashes") as scratch:
        hashed = scratch.keep(_hash_lines(documents, long_line_bytes))
        candidates = materialise(
            _find_candidate_chunks(
                hashed.join(_find_unique_positions(hashed), KEY, "left")
            ),
            "line-chunks",
        )

    # Wrapping each row in an array prevents column pruning, so all joins below reuse the same shuffle.
    wrapped = documents.selectExpr(*KEY_SQL, "array(struct(*)) AS box")
    chunk_duplicates = _with_repeats(wrapped, candidates, "chunks", "repeats")
    pair_sql = _CHUNK_SQL.format(first="i", last="i + 1")
    covered_pairs = f"flatten(transform(repeats, chunk -> array_remove({_CHUNK_LINES_SQL}, int(chunk & 4294967295L))))"
    pair_candidates = chunk_duplicates.selectExpr(
        *KEY,
        "repeats",
        f"transform(array_except(seams, {covered_pairs}), i -> {pair_sql}) AS pairs",
    )
    duplicates = _with_repeats(wrapped, pair_candidates, "pairs", "repeated_pairs")

    nr_runs = "size(filter(further, (i, k) -> NOT get(further, k - 1) <=> i - 1))"
    deduplicated_sql = let(
        rf"""struct(
            array_join(transform(staying, i -> lines[i]), '\n'), size(repeats) + {nr_runs},
            size(lines) - size(staying))""",
        lines=_LINES_SQL,
        in_chunks=f"flatten(transform(repeats, chunk -> {_CHUNK_LINES_SQL}))",
        further=f"array_except(flatten(transform(repeated_pairs, chunk -> {_CHUNK_LINES_SQL})), in_chunks)",
        staying="array_except(sequence(0, size(lines) - 1), concat(in_chunks, further))",
    )
    schema = "struct<text: string, n_removed_chunks: bigint, n_removed_lines: bigint>"
    has_duplicates = "size(repeats) > 0 OR size(repeated_pairs) > 0"
    outcome_sql = f"if({has_duplicates}, CAST({deduplicated_sql} AS {schema}), CAST(struct(text, 0, 0) AS {schema}))"
    joined = wrapped.join(duplicates, KEY, "left").selectExpr(
        "repeats", "repeated_pairs", *_UNWRAP_EXPRS
    )
    # Use a generator so that the expression is evaluated once, however many filters reference it.
    return joined.selectExpr("document", f"explode(array({outcome_sql})) AS outcome")


def _hash_lines(documents: DataFrame, long_line_bytes: int) -> DataFrame:
    """Compute ``hashes`` per document: index ``2i`` for line ``i`` if it is long, ``2i + 1`` for the pair it starts."""
    line_hash = "line_hashes[place DIV 2]"
    next_line_hash = "line_hashes[place DIV 2 + 1]"
    rolling_hash = f"(shiftleft({line_hash}, 1) | shiftrightunsigned({line_hash}, 63)) ^ {next_line_hash}"
    has_many_words = rf"""octet_length(lines[place DIV 2]) > {2 * PASSAGE_WORDS}
        AND lines[place DIV 2] RLIKE '^\\s*+(?:\\S++\\s++){{{PASSAGE_WORDS}}}\\S'"""
    hashes_sql = let(
        f"""transform(sequence(0, 2 * size(lines) - 2), place -> CASE
            WHEN place % 2 = 1 THEN {rolling_hash}
            WHEN octet_length(lines[place DIV 2]) >= {long_line_bytes} OR ({has_many_words}) THEN {line_hash} END)""",
        lines=_STRIPPED_LINES_SQL,
        line_hashes=r"transform(lines, (line, i) -> if(i > 0 OR line RLIKE '\\S', xxhash64(line), NULL))",
    )
    return (
        documents.filter("text <> ''")
        .selectExpr(*KEY_SQL, f"{hashes_sql} AS hashes")
        .dropDuplicates(KEY)
    )


def _find_unique_positions(hashed: DataFrame) -> DataFrame:
    """Return the positions in each document whose hash occurs only once in the corpus."""
    positions = hashed.selectExpr(*KEY, "posexplode(hashes) AS (place, hash)").filter(
        "hash IS NOT NULL"
    )
    min_exprs = [f"min({name}) AS {name}" for name in (*KEY, "place")]
    unique_hashes = (
        positions.groupBy("hash")
        .agg(*exprs("count(*) AS uses", *min_exprs))
        .filter("uses = 1")
    )
    return unique_hashes.groupBy(*KEY).agg(collect_list("place").alias("unique_places"))


def _find_candidate_chunks(hashed: DataFrame) -> DataFrame:
    """Return candidate duplicate ``chunks`` and ``seams`` (line pairs, by first line) for documents that have any."""
    is_boundary = """
        get(seams, k - 1) <=> place - 2 AND get(seams, k + 1) <=> place + 2
        AND hashes[place] > greatest(get(hashes, place - 2), get(hashes, place + 2))"""
    chunk_sql = _CHUNK_SQL.format(first="opening DIV 2", last="(closing + 1) DIV 2")
    candidates_sql = let(
        f"""named_struct(
            'chunks', zip_with(concat(openings, singles), concat(closings, singles), (opening, closing) -> {chunk_sql}),
            'seams', transform(seams, place -> int(place DIV 2)))""",
        places="filter(sequence(0, size(hashes) - 1), place -> hashes[place] IS NOT NULL)",
        shared="array_except(places, coalesce(unique_places, array()))",
        seams="filter(shared, place -> place % 2 = 1)",
        joints=f"filter(seams, (place, k) -> NOT ({is_boundary}))",
        openings="filter(joints, (place, k) -> NOT get(joints, k - 1) <=> place - 2)",
        closings="filter(joints, (place, k) -> NOT get(joints, k + 1) <=> place + 2)",
        singles="filter(shared, place -> place % 2 = 0)",
    )
    return hashed.selectExpr(*KEY, f"inline(array({candidates_sql}))").filter(
        "size(chunks) > 0"
    )


def _with_repeats(
    wrapped: DataFrame, candidates: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Replace ``input_col`` with ``output_col``, which holds only the chunks that duplicate an earlier chunk."""
    first_occurrences = _find_first_occurrences(
        wrapped.join(candidates, KEY).selectExpr(
            *KEY, f"{input_col} AS chunks", *_UNWRAP_EXPRS
        )
    )
    return candidates.join(first_occurrences, KEY, "left").selectExpr(
        f"* EXCEPT ({input_col}, firsts)",
        f"array_except({input_col}, coalesce(firsts, array())) AS {output_col}",
    )


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Return ``firsts``, the chunks in each document that are the first occurrence of their content."""
    content_sql = rf"array_join(transform({_CHUNK_LINES_SQL}, i -> lines[i]), '\n')"
    chunks_sql = let(
        f"transform(chunks, chunk -> named_struct('chunk', chunk, 'content', {content_sql}))",
        lines=_STRIPPED_LINES_SQL,
    )
    occurrences = candidates.selectExpr(*KEY, f"inline({chunks_sql})")
    first_occurrences = occurrences.groupBy(xxhash64("content"), "content").agg(
        F.min(struct(*KEY, "chunk")).alias("first")
    )
    return (
        first_occurrences.select("first.*")
        .groupBy(*KEY)
        .agg(collect_list("chunk").alias("firsts"))
    )
