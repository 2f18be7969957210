"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests (Eppstein
et al., "What's the Difference?", 2011). Each digest is added to one cell in each of three rows.
Subtracting two tables cancels shared paragraphs. A pure cell (one holding a single digest) can then
be decoded, and removing its digest from its other cells exposes more pure cells. If this peeling
stalls, the difference exceeds the table's capacity and decoding is retried with larger tables.

Everything is a column expression, so the work stays in the JVM and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.functions.binding import cached_expression, let, with_non_inlined_column
from crowdside.llm.corpus import temp_column_name, text_or_empty

_TABLE_ROWS = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 14
_MAX_PEELS = 24

_CELL_SCHEMA = "struct<count: int, digest: long, check: int>"
_CELL_HEX_DIGITS = 32
_LOW_32_BITS_MASK = (1 << 32) - 1

# Temporary columns: the sketches of both versions and their decoded difference.
_OLD = temp_column_name()
_NEW = temp_column_name()
_RECOVERED = temp_column_name()


def fingerprint_texts(
    docs: DataFrame, width: int = 8, separator: str = "\n"
) -> DataFrame:
    """Add ``fingerprint``, a hex-encoded IBLT with three rows of ``width`` cells.

    The text is split into paragraphs on the regular expression ``separator``, and surrounding
    whitespace is trimmed. Paragraph order, duplicates and blank paragraphs are ignored, so null,
    empty and blank texts have an all-zero fingerprint. Rows are processed independently, so
    ``doc_id`` may be null or duplicated.
    """
    return compare_versions(docs, width=width, separator=separator)


def compare_versions(
    docs: DataFrame, *versions: str, width: int = 8, separator: str = "\n"
) -> DataFrame:
    """Fingerprint ``text`` as ``fingerprint_texts`` does and compare it with other text columns.

    For each column in ``versions``, add ``<version>_fingerprint`` and a ``<version>_change``
    struct: the sorted digests of the ``removed`` and ``added`` paragraphs, the number of ``cells``
    needed to recover them, and ``likeness``, the Jaccard similarity of the two paragraph sets.
    ``likeness`` is 1 if neither text has any paragraphs.
    """
    if width < 1:
        raise ValueError("width must be positive")

    def with_sketch(df: DataFrame, sketch_col: str, text_col: str) -> DataFrame:
        digests_df = df.withColumn(
            sketch_col, paragraph_digests(text_or_empty(text_col), separator)
        )
        return with_non_inlined_column(
            digests_df, sketch_col, _sketch(sketch_col, width)
        )

    df = with_sketch(docs, _OLD, "text").withColumn(
        "fingerprint", _encode_fingerprint(_OLD)
    )
    for version in versions:
        df = with_non_inlined_column(
            with_sketch(df, _NEW, version), _RECOVERED, _recover_difference(width)
        )
        new_columns = {
            f"{version}_fingerprint": _encode_fingerprint(_NEW),
            f"{version}_change": _change(),
        }
        df = df.withColumns(new_columns)
    return df.drop(_OLD, _NEW, _RECOVERED)


def compare_fingerprints(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add ``change``, the digests ``removed`` and ``added`` between two stored fingerprints.

    The original texts are not needed. ``change`` is null if either fingerprint is null, if their
    widths differ, or if the difference exceeds the tables' capacity. In the last case, use
    ``compare_versions`` to recover it from the texts.
    """
    width = (F.length(old_col) / (_TABLE_ROWS * _CELL_HEX_DIGITS)).cast("int")
    peeled = _peel_table(
        F.zip_with(
            _decode_fingerprint(old_col), _decode_fingerprint(new_col), _subtract_cells
        ),
        width,
    )
    is_comparable = (F.length(old_col) == F.length(new_col)) & (width > 0)
    recovered_df = with_non_inlined_column(
        df, _RECOVERED, F.when(is_comparable, peeled)
    )
    change_fields = _digests_with_count(1).alias("removed"), _digests_with_count(
        -1
    ).alias("added")
    change = F.when(F.col(_RECOVERED).isNotNull(), F.struct(*change_fields))
    return recovered_df.withColumn("change", change).drop(_RECOVERED)


def paragraph_digests(text: Column, separator: str = "\n") -> Column:
    """Return the ``xxhash64`` of each distinct paragraph, for looking up reported digests."""
    trimmed = F.transform(
        F.split(text, separator), lambda p: F.btrim(p, F.lit(" \t\n\v\f\r"))
    )
    paragraphs = F.filter(trimmed, lambda paragraph: paragraph != "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


@cached_expression
def _sketch(digests: str, width: int) -> Column:
    def with_table(digest_array: Column) -> Column:
        return F.struct(
            digest_array.alias("digests"),
            _build_table(digest_array, F.lit(width)).alias("table"),
        )

    return let(F.col(digests), with_table)


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("check")
    )


def _subtract_cells(cell: Column, other: Column) -> Column:
    return _make_cell(
        cell["count"] - other["count"],
        cell["digest"].bitwiseXOR(other["digest"]),
        cell["check"].bitwiseXOR(other["check"]),
    )


def _build_table(digests: Column, width: Column) -> Column:
    """Build the IBLT of ``digests`` by subtracting their negated entries from an empty table."""
    empty_table = F.array_repeat(
        F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(_CELL_SCHEMA), width * _TABLE_ROWS
    )
    negated_entries = F.transform(
        digests, lambda digest: _make_cell(F.lit(-1), digest, F.hash(digest))
    )
    return let(
        negated_entries, lambda entries: _subtract_entries(empty_table, entries, width)
    )


def _subtract_entries(table: Column, entries: Column, width: Column) -> Column:
    """Subtract each single-digest cell in ``entries`` from the three cells it hashes to.

    Sorting packed (cell index, entry number) keys groups the entries after their cell's marker, a
    key with entry number 0. This avoids an O(cells * entries) scan.
    """

    def build_sort_keys(entry: Column, index: Column) -> Column:
        cell_indices = [
            F.pmod(F.xxhash64(entry["digest"], F.lit(row)), width) + width * row
            for row in range(_TABLE_ROWS)
        ]
        return F.array(
            *(F.shiftleft(cell_index, 32) + (index + 1) for cell_index in cell_indices)
        )

    def update_table(sorted_keys: Column) -> Column:
        def update_cell(cell: Column, start: Column, end: Column) -> Column:
            def entry_at(pos: Column) -> Column:
                return F.element_at(
                    entries, sorted_keys[pos].bitwiseAND(_LOW_32_BITS_MASK).cast("int")
                )

            cell_entries = F.transform(F.sequence(start + 1, end - 1), entry_at)
            return F.when(end - start == 1, cell).otherwise(
                F.aggregate(cell_entries, cell, _subtract_cells)
            )

        positions = F.sequence(F.lit(0), F.size(sorted_keys) - 1)
        return let(
            F.filter(
                positions,
                lambda pos: sorted_keys[pos].bitwiseAND(_LOW_32_BITS_MASK) == 0,
            ),
            lambda offsets: F.transform(
                table, lambda cell, i: update_cell(cell, offsets[i], offsets[i + 1])
            ),
        )

    last_marker = F.shiftleft((width * _TABLE_ROWS).cast("long"), 32)
    markers = F.sequence(F.lit(0).cast("long"), last_marker, F.lit(1 << 32))
    return let(
        F.sort_array(
            F.concat(markers, F.flatten(F.transform(entries, build_sort_keys)))
        ),
        update_table,
    )


def _peel_table(table: Column, width: Column) -> Column:
    """Decode ``table`` into its ``entries`` and number of ``cells``, or null if decoding fails."""

    def make_state(residual: Column, entries: Column, is_done: Column) -> Column:
        return F.struct(
            residual.alias("rest"), entries.alias("entries"), is_done.alias("is_over")
        )

    def find_pure_cells(residual: Column) -> Column:
        """Return the cells that hold a single digest, deduplicated by digest."""

        def deduplicate(sorted_cells: Column) -> Column:
            def is_first(cell: Column, i: Column) -> Column:
                return ~cell["digest"].eqNullSafe(F.get(sorted_cells, i - 1)["digest"])

            return F.filter(sorted_cells, is_first)

        def is_pure(cell: Column) -> Column:
            return (F.abs(cell["count"]) == 1) & (
                F.hash(cell["digest"]) == cell["check"]
            )

        return let(F.sort_array(F.filter(residual, is_pure)), deduplicate)

    def peel_once(state: Column, _: Column) -> Column:
        def remove_pure_cells(pure_cells: Column) -> Column:
            is_done = F.size(pure_cells) == 0
            residual = F.when(is_done, state["rest"]).otherwise(
                _subtract_entries(state["rest"], pure_cells, width)
            )
            return make_state(residual, F.concat(state["entries"], pure_cells), is_done)

        return F.when(state["is_over"], state).otherwise(
            let(find_pure_cells(state["rest"]), remove_pure_cells)
        )

    def finalize(state: Column) -> Column:
        is_empty = F.forall(
            state["rest"],
            lambda c: (c["count"] == 0) & (c["digest"] == 0) & (c["check"] == 0),
        )
        return F.when(
            is_empty, F.struct(state["entries"], (width * _TABLE_ROWS).alias("cells"))
        )

    table_schema = f"array<{_CELL_SCHEMA}>"
    initial_state = make_state(
        table.cast(table_schema), F.array().cast(table_schema), F.lit(False)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELS)), initial_state, peel_once, finalize
    )


@cached_expression
def _recover_difference(first_width: int) -> Column:
    """Decode the fingerprints' difference, retrying with larger tables until decoding succeeds."""
    old, new = F.col(_OLD), F.col(_NEW)

    def try_decode(decoded: Column, width: Column) -> Column:
        def get_table(sketch: Column) -> Column:
            larger_table = _build_table(sketch["digests"], width)
            return F.when(width == first_width, sketch["table"]).otherwise(larger_table)

        tables = F.transform(F.array(old, new), get_table)
        difference = let(
            tables, lambda pair: F.zip_with(pair[0], pair[1], _subtract_cells)
        )
        can_fit = width * _TABLE_ROWS >= F.abs(
            F.size(old["digests"]) - F.size(new["digests"])
        )
        return F.coalesce(decoded, F.when(can_fit, _peel_table(difference, width)))

    widths = (first_width * _GROWTH_FACTOR**attempt for attempt in range(_MAX_ATTEMPTS))
    widths = F.lit([width for width in widths if width * _TABLE_ROWS < 1 << 31])
    null_result = F.lit(None).cast(
        f"struct<entries: array<{_CELL_SCHEMA}>, cells: int>"
    )
    return F.aggregate(widths, null_result, try_decode)


def _digests_with_count(count: int) -> Column:
    entries = F.filter(
        F.col(_RECOVERED)["entries"], lambda entry: entry["count"] == count
    )
    return F.sort_array(entries["digest"])


@cached_expression
def _change() -> Column:
    removed = _digests_with_count(1)
    added = _digests_with_count(-1)
    old_count = F.size(F.col(_OLD)["digests"])
    similarity = F.try_divide(old_count - F.size(removed), old_count + F.size(added))
    return F.struct(
        removed.alias("removed"),
        added.alias("added"),
        F.col(_RECOVERED)["cells"].alias("cells"),
        F.coalesce(similarity, F.lit(1.0)).alias("likeness"),
    )


@cached_expression
def _encode_fingerprint(sketch: str) -> Column:
    def encode_cell(cell: Column) -> Column:
        count = cell["count"].cast("long")
        checksum = cell["check"].cast("long")
        halves = (
            F.shiftleft(count, 32) + checksum.bitwiseAND(_LOW_32_BITS_MASK),
            cell["digest"],
        )
        return F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves))

    return F.lower(F.array_join(F.transform(F.col(sketch)["table"], encode_cell), ""))


def _decode_fingerprint(fingerprint_col: str) -> Column:
    """Parse a hex string produced by ``_encode_fingerprint`` back into a table."""

    def decode_cell(cell_hex: Column) -> Column:
        hex_words = (
            F.substring(cell_hex, start, 8) for start in range(1, _CELL_HEX_DIGITS, 8)
        )
        count, checksum, high, low = (
            F.conv(hex_word, 16, 10).cast("long") for hex_word in hex_words
        )
        signed = (
            F.shiftright(F.shiftleft(word, 32), 32).cast("int")
            for word in (count, checksum)
        )
        return _make_cell(
            next(signed), F.shiftleft(high, 32).bitwiseOR(low), next(signed)
        )

    return F.transform(
        F.regexp_extract_all(fingerprint_col, F.lit(f"(.{{{_CELL_HEX_DIGITS}}})")),
        decode_cell,
    )
