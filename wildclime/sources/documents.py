"""Read entries from arbitrarily large files that each contain one JSON array or object.

A large document is read in byte ranges that start after a comma. Whether that comma separates
top-level entries depends on all preceding text, so each range first computes its quote count and
its nesting depth delta for both cases: starting outside a string and starting inside one. Prefix
sums over these values give each range its initial parser state, which locates its first top-level
comma. Splitting there and adding brackets produces chunks that are standalone JSON documents. The
full document is valid if and only if every chunk is valid and non-empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wildclime.filesystem import FileSystem
from wildclime.operators.joins import null_safe_join, stack
from wildclime.scratch import materialize, materialize_large_rows
from wildclime.session import configured
from wildclime.sources.files import FILES, file_path, list_files, with_contents

RANGE_BYTES = 8 << 20


class DocumentFolder:
    """A directory of documents, numbered in path order, that can be read selectively."""

    def __init__(
        self, spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
    ) -> None:
        self._spark = spark
        self._path = path
        self._range_bytes = range_bytes
        self._listing = list_files(spark, path)

    def digests(self) -> DataFrame:
        """Return a ``digest`` of path, length and mtime per ``file_id``, without opening files."""
        digest = F.xxhash64("path", "length", "modified")
        return self._listing.select("file_id", digest.alias("digest"))

    def where(self, condition: Column) -> DataFrame:
        """Like `read_documents`, but for a ``file_id`` range. Other files are not opened."""
        listing = self._listing.where(condition)
        min_path, max_path, max_length = listing.agg(
            F.min("path"), F.max("path"), F.max("length")
        ).first()
        in_path_range = F.col("_metadata.file_path").between(min_path, max_path)
        is_large = F.col("_metadata.file_size") > self._range_bytes
        small_files = with_contents(listing, self._path, in_path_range & ~is_large)
        if (max_length or 0) <= self._range_bytes:
            return small_files
        return stack(
            [
                small_files,
                _ranges_to_chunks(self._ranges(listing, in_path_range & is_large)),
            ]
        )

    def _ranges(self, listing: DataFrame, file_filter: Column) -> DataFrame:
        """Read files as byte ranges, split by Spark at the commas nearest to fixed offsets."""
        start = F.col("_metadata.file_block_start").alias("start")
        ranges = (
            self._spark.read.text(self._path, lineSep=",")
            .where(file_filter)
            .select(
                file_path(),
                start,
                "value",
                F.monotonically_increasing_id().alias("place"),
            )
            .groupBy("path", "start")
            .agg(_concat_in_order("value", "place").alias("text"))
        )
        size_keys = (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.files.openCostInBytes",
        )
        with configured(self._spark, dict.fromkeys(size_keys, str(self._range_bytes))):
            return materialize_large_rows(
                null_safe_join(ranges, listing, ["path"]).drop("path")
            )


Documents = DataFrame | DocumentFolder


def file_digests(documents: Documents) -> DataFrame:
    """Return a ``digest`` per ``file_id`` for change detection."""
    if isinstance(documents, DocumentFolder):
        return documents.digests()
    digest = F.bit_xor(F.xxhash64(*documents.columns))
    return documents.groupBy("file_id").agg(digest.alias("digest"))


def read_documents(
    spark: SparkSession,
    path: str,
    *,
    missing_ok: bool = False,
    range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Like `read_files`, but split files over ``range_bytes`` into chunks numbered by ``piece``.

    Each chunk is one row. A task reads at most one byte range of such a file, and holds at most
    one range plus one entry in memory.
    """
    if missing_ok and not FileSystem(spark, path).exists(path):
        return FILES.empty(spark)
    return DocumentFolder(spark, path, range_bytes).where(F.lit(True))


def split_documents(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Chunk large ``file_id``/``content`` rows across partitions, as `read_documents` does."""
    length = F.octet_length("content")
    fragments = F.col("fragments")
    is_large = F.coalesce(length > range_bytes, F.lit(False))
    step = F.ceil(F.size(fragments) / F.col("length") * range_bytes).cast("int")
    range_texts = F.transform(
        F.sequence(F.lit(1), F.size(fragments), step),
        lambda start: F.array_join(F.slice(fragments, start, step), ","),
    )
    ranges = (
        files.where(is_large)
        .select(
            "file_id",
            length.alias("length"),
            F.split("content", ",").alias("fragments"),
        )
        .select("file_id", "length", F.posexplode(range_texts).alias("start", "text"))
    )
    chunks = _ranges_to_chunks(
        materialize_large_rows(ranges.repartition("file_id", "start"))
    )
    return stack([files.where(~is_large), chunks])


def explode_document_entries(files: DataFrame, entries: Column) -> DataFrame:
    """Explode documents into one row per ``entry``, numbered by ``entry_pos``.

    ``entries`` is an expression that parses ``content`` into an array. If it is null, the file
    yields a single row with a ``reason`` and its raw ``text``. For a chunked file, ``text`` is the
    first corrupt chunk, or null if the file's quotes or brackets are unbalanced.
    """
    parsed = files.withColumn("entries", entries)
    if "piece" not in files.columns:
        return _explode_entries(parsed, F.lit(0))
    whole_files = parsed.where(F.isnull("piece"))
    chunks = parsed.where(F.isnotnull("piece"))
    return _explode_entries(whole_files, F.lit(0)).union(
        _explode_entries(_validate_chunks(chunks), F.col("before"))
    )


def _explode_entries(parsed: DataFrame, entry_offset: Column) -> DataFrame:
    is_corrupt = F.isnull("entries")
    return (
        parsed.select(
            "file_id",
            entry_offset.alias("before"),
            F.when(is_corrupt, F.col("content")).alias("text"),
            F.when(is_corrupt, "corrupt_file").alias("reason"),
            "entries",
        )
        .select("*", F.posexplode_outer("entries").alias("pos", "entry"))
        .where(F.isnotnull("pos") | F.isnotnull("reason"))
        .withColumn("entry_pos", F.col("before") + F.col("pos") + 1)
        .select("file_id", "entry_pos", "entry", "text", "reason")
    )


def _validate_chunks(chunks: DataFrame) -> DataFrame:
    """Return all chunks of valid files and the first corrupt chunk of each invalid file.

    The added ``before`` column is the number of entries in the file's preceding chunks.
    """
    entry_count = F.array_size("entries")
    chunks = materialize_large_rows(
        chunks.withColumn("count", entry_count).withColumn(
            "content", F.when(F.zeroifnull(entry_count) == 0, F.col("content"))
        )
    )
    is_corrupt = F.isnull("count") | (
        (F.col("count") == 0) & (F.count("*").over(_file_window()) > 1)
    )
    chunk_stats = chunks.select(
        "file_id",
        "piece",
        (F.sum("count").over(_file_window().orderBy("piece")) - F.col("count")).alias(
            "before"
        ),
        F.min(F.when(is_corrupt, F.col("piece")))
        .over(_file_window())
        .alias("first_damaged"),
    )
    is_valid_file = F.isnull("first_damaged")
    selected_chunks = chunk_stats.where(
        is_valid_file | (F.col("piece") == F.col("first_damaged"))
    )
    return chunks.join(selected_chunks, ["file_id", "piece"]).withColumn(
        "entries", F.when(is_valid_file, F.col("entries"))
    )


def _ranges_to_chunks(ranges: DataFrame) -> DataFrame:
    """Reassemble ranges (``start``, ``text``) into standalone JSON chunks.

    Window functions run only on range metadata, never on the full text.
    """
    states = materialize(_compute_parser_states(ranges))
    join_keys = ["file_id", "start"]
    fragments = F.split(_extract_delimiters(F.col("text")), ",")
    continuation_count = F.when(F.col("opens"), 0).otherwise(
        _count_continuation_fragments(F.col("fragments"))
    )
    starts_chunk = (F.col("continuing") < F.col("size")).cast("int")
    split_points = materialize(
        ranges.join(states.where("paired"), join_keys)
        .withColumn("fragments", fragments)
        .withColumns({"continuing": continuation_count, "size": F.size("fragments")})
        .select(*join_keys, "bracket", "continuing", "size")
        .withColumn(
            "begun", F.zeroifnull(F.sum(starts_chunk).over(_preceding_ranges_window()))
        )
        .withColumn("pieces", F.sum(starts_chunk).over(_file_window()))
    )

    def take_fragments(count: Column) -> Column:
        return F.when(
            count != 0, F.call_function("substring_index", "text", F.lit(","), count)
        )

    segments = F.array(
        take_fragments(F.col("continuing")),
        take_fragments(F.col("continuing") - F.col("size")),
    )
    chunk_no = F.col("piece")
    bracket = F.col("bracket")
    content = F.concat_ws(
        "",
        F.when(chunk_no > 1, bracket),
        _concat_in_order("half", "start"),
        F.when(chunk_no < F.col("pieces"), F.translate(bracket, "[{", "]}")),
    )
    chunks = (
        ranges.join(split_points, join_keys)
        .select(
            *join_keys,
            "bracket",
            "begun",
            "pieces",
            F.posexplode(segments).alias("later", "half")
        )
        .where(F.isnotnull("half"))
        .withColumn("piece", F.col("begun") + F.col("later"))
        .groupBy("file_id", "piece", "pieces", "bracket")
        .agg(content.alias("content"))
    )
    malformed_files = states.where("opens AND NOT paired").select("file_id")
    return materialize_large_rows(
        stack([chunks.select("file_id", "content", "piece"), malformed_files])
    )


def _compute_parser_states(ranges: DataFrame) -> DataFrame:
    """Compute the parser state at the start of each range.

    ``inside`` is 1 within a string, ``depth`` is the nesting depth, and ``paired`` is true if the
    file was read completely and its quotes and brackets are balanced.
    """
    text, delimiters = F.col("text"), F.col("marks")
    range_stats = ranges.withColumn("marks", _extract_delimiters(text)).select(
        "file_id",
        "start",
        "length",
        F.when(F.is_valid_utf8(text), F.octet_length(text) + 1).alias("bytes"),
        F.regexp_extract(text, r"\A\s*+([\[{])", 1).alias("bracket"),
        _count_quotes(delimiters).alias("quotes"),
        F.array(
            *(_depth_delta(delimiters, F.lit(in_string)) for in_string in (0, 1))
        ).alias("rises"),
    )
    depth_delta = F.col("rises")[F.col("inside")]
    # The text reader drops a byte order mark and a trailing comma, both invalid in a document.
    is_complete = F.sum("bytes").over(_file_window()).eqNullSafe(F.col("length") + 1)
    is_balanced = (
        is_complete
        & (F.sum("quotes").over(_file_window()) % 2 == 0)
        & (F.sum(depth_delta).over(_file_window()) == 0)
    )
    in_string = (
        F.zeroifnull(F.sum("quotes").over(_preceding_ranges_window())) % 2
    ).cast("int")
    return range_stats.withColumn("inside", in_string).select(
        "file_id",
        "start",
        "inside",
        F.zeroifnull(F.sum(depth_delta).over(_preceding_ranges_window())).alias(
            "depth"
        ),
        (F.count("*").over(_preceding_ranges_window()) == 0).alias("opens"),
        F.min_by("bracket", "start").over(_file_window()).alias("bracket"),
        is_balanced.alias("paired"),
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_id")


def _preceding_ranges_window() -> WindowSpec:
    return _file_window().orderBy("start").rowsBetween(Window.unboundedPreceding, -1)


def _count_continuation_fragments(fragments: Column) -> Column:
    """Count the leading fragments that continue an entry started in an earlier range."""

    def make_state(count: Column, in_string: Column, depth: Column) -> Column:
        return F.struct(
            count.alias("count"), in_string.alias("inside"), depth.alias("depth")
        )

    def advance_state(acc: Column, delimiters: Column) -> Column:
        in_string, depth = acc["inside"], acc["depth"]
        next_state = make_state(
            acc["count"] + 1,
            (in_string + _count_quotes(delimiters)) % 2,
            depth + _depth_delta(delimiters, in_string),
        )
        return F.when((in_string == 0) & (depth == 1), acc).otherwise(next_state)

    initial_state = make_state(F.lit(0), F.col("inside"), F.col("depth"))
    return F.aggregate(fragments, initial_state, advance_state)["count"]


def _extract_delimiters(text: Column) -> Column:
    """Strip everything except commas, brackets and unescaped quotes."""
    return F.regexp_replace(text, r'\\[\\"]?|[^\\",\[\]{}]++', "")


def _count_quotes(delimiters: Column) -> Column:
    return _count_occurrences(delimiters, '"')


def _depth_delta(delimiters: Column, in_string: Column) -> Column:
    """Return the net change in nesting depth, starting inside (1) or outside (0) a string."""
    outside_strings = F.regexp_replace(
        F.concat(F.repeat(F.lit('"'), in_string), delimiters), r'"[^"]*+"?', ""
    )
    open_count, close_count = (
        sum(_count_occurrences(outside_strings, char) for char in brackets)
        for brackets in ("[{", "]}")
    )
    return open_count - close_count


def _count_occurrences(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def _concat_in_order(column: str, order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, column)))[column], ","
    )
