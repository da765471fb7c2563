"""Text extraction path: extract the trades section from each document and parse it as a table.

A section may be as long as its document, so it is processed in parts, one per text chunk.
`section_parts` computes the candidate parts of each chunk; the other functions take its result,
use small per-part summaries to select the parts in the section, and number their lines. All but
`row_widths` read the parts twice, so stage them first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    expr,
    get,
    inline,
    instr,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from docgrid.functions.text import tokens
from docgrid.operators.chunks import text_chunks
from docgrid.operators.joins import join_summaries

# Maps each trade column to its heading in the document.
TRADE_HEADINGS = {
    "cv": "C/V",
    "mercadoria": "Mercadoria",
    "vcto": "Vcto.",
    "qtde": "Qtde.",
    "preco": "Preço",
    "tipo": "Tipo",
    "valor": "Valor",
    "dc": "D/C",
    "taxa": "Taxa",
}

_PART_KEYS = ["doc_id", "chunk", "opens"]
_JOINED_TEXT = "array_join(sort_array(collect_list(struct(chunk, text))).text, '')"


@dataclass(frozen=True)
class SectionMarkers:
    """A section runs from `start`, anywhere in a line, to just before a later line that begins with `end`."""

    start: str = "C/V"
    end: str = "Posição Ajuste"

    def __post_init__(self):
        if any(not marker or "\n" in marker for marker in (self.start, self.end)):
            raise ValueError("a marker must be non-empty text without line feeds")

    @property
    def closing(self) -> str:
        return "\n" + self.end

    @property
    def overlap(self) -> bool:
        return self.start in self.end or any(
            self.start.startswith(self.end[i:]) for i in range(len(self.end))
        )

    def from_start(self, text: Column) -> Column:
        """Return the text from the first start marker onward, or null if there is no start marker."""
        return when(text.contains(self.start), substr(text, instr(text, self.start)))


def section_parts(
    page_texts: DataFrame, markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Return each chunk's candidate opening and continuation parts for its document's first section.

    One row per (doc_id, chunk, opens), and at least one per document. `text` is truncated at the first
    end marker and `closes` indicates whether one was found. `header` holds the tokens of an opening
    line, and `widths` is a histogram of the token counts of the subsequent non-empty lines.
    """
    return chunk_parts(text_chunks(page_texts), markers)


def chunk_parts(
    chunks: DataFrame, markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Compute `section_parts` from existing chunks. Each chunk is processed independently."""
    text = col("text")
    candidates = array(
        struct(lit(True).alias("opens"), markers.from_start(text).alias("text")),
        expr("struct(false as opens, if(chunk > 0, text, '') as text)"),
    )
    row_lines = expr("array_remove(slice(lines, 2, size(lines)), '')")
    return (
        chunks.select("doc_id", "chunk", inline(candidates))
        .filter("text is not null and (opens or chunk != 0)")
        .withColumns(
            {
                "closes": text.contains(markers.closing),
                "text": substring_index(text, markers.closing, 1),
            }
        )
        .withColumn("lines", split(text, "\n"))
        .withColumns(
            {
                "header": tokens(col("lines")[0]),
                "widths": transform(row_lines, lambda line: size(tokens(line))),
            }
        )
        .selectExpr(
            *_PART_KEYS,
            "closes",
            "text",
            "header",
            "size(lines) - 1 as n_lines",
            "size(widths) as n_rows",
            """transform(array_distinct(widths),
                         w -> struct(w as width, size(widths) - size(array_remove(widths, w)) as n)) as widths""",
        )
    )


def _compute_part_metadata(parts: DataFrame) -> DataFrame:
    """Drop the text, flag the parts in the section as `chosen`, and add section-level aggregates and offsets."""
    doc_window = "over (partition by doc_id)"
    preceding = "over (partition by doc_id order by chunk, opens rows between unbounded preceding and 1 preceding)"
    return (
        parts.drop("text")
        .selectExpr("*", f"min(if(opens, chunk, null)) {doc_window} as first_chunk")
        .selectExpr(
            "*", "if(opens, chunk = first_chunk, chunk > first_chunk) as follows"
        )
        .selectExpr(
            "*", f"min(if(follows and closes, chunk, null)) {doc_window} as last_chunk"
        )
        .selectExpr("*", "coalesce(follows and chunk <= last_chunk, false) as chosen")
        .selectExpr(
            *_PART_KEYS,
            "chosen",
            "n_rows",
            "widths",
            f"max(if(chosen and opens, header, null)) {doc_window} as names",
            f"max(if(chosen, array_max(widths.width), null)) {doc_window} as max_width",
            f"coalesce(sum(if(chosen, n_lines, 0)) {preceding}, 0) as lines_before",
            f"coalesce(sum(if(chosen, n_rows, 0)) {preceding}, 0) as rows_before",
        )
    )


def _select_chosen_parts(parts: DataFrame) -> DataFrame:
    return join_summaries(
        parts.select(*_PART_KEYS, "text"),
        _compute_part_metadata(parts).filter("chosen"),
        _PART_KEYS,
    )


def section_texts(parts: DataFrame) -> DataFrame:
    """Return (doc_id, status, section) for every document; `section` is null if the status is 'no_section'."""
    return (
        join_summaries(
            parts.select(*_PART_KEYS, "text"), _compute_part_metadata(parts), _PART_KEYS
        )
        .selectExpr("doc_id", "chunk", "chosen", "if(chosen, text, '') as text")
        .groupBy("doc_id")
        .agg(expr("bool_or(chosen) as found"), expr(f"{_JOINED_TEXT} as section"))
        .selectExpr(
            "doc_id",
            "if(found, 'ok', 'no_section') as status",
            "if(found, section, null) as section",
        )
    )


def numbered_lines(parts: DataFrame) -> DataFrame:
    """Return (doc_id, line_no, line, tokens, role) for every line of a section, including empty lines."""
    return (
        _select_chosen_parts(parts)
        .selectExpr(
            "doc_id",
            "opens",
            "lines_before",
            r"posexplode(split(text, '\n')) as (position, line)",
        )
        .filter("opens or position > 0")
        .select(
            "doc_id",
            expr("int(lines_before + position) as line_no"),
            "line",
            tokens("line").alias("tokens"),
            expr(
                "case when position = 0 then 'header' when line = '' then 'dropped' else 'data' end as role"
            ),
        )
    )


def row_widths(parts: DataFrame) -> DataFrame:
    """Return (doc_id, status, header_width, max_width, n_rows, n_short, n_wide) for every document.

    A section is a valid table (status 'ok') if its widest row has exactly as many tokens as its header.
    """

    def count_rows(condition: str) -> Column:
        return expr(
            f"sum(aggregate(filter(widths, w -> chosen and {condition}), 0L, (n, w) -> n + w.n))"
        )

    status = """
        case when header_width is null then 'no_section'
             when n_rows = 0 then 'empty'
             when max_width = header_width then 'ok'
             else 'width_mismatch' end
    """
    return (
        _compute_part_metadata(parts)
        .groupBy("doc_id")
        .agg(
            expr("max(array_size(names)) as header_width"),
            expr("max(max_width) as max_width"),
            expr("sum(if(chosen, n_rows, 0)) as n_rows"),
            count_rows("w.width < size(names)").alias("n_short"),
            count_rows("w.width > size(names)").alias("n_wide"),
        )
        .selectExpr(
            "doc_id",
            f"{status} as status",
            "header_width",
            "max_width",
            "n_rows",
            "n_short",
            "n_wide",
        )
    )


def text_rows(parts: DataFrame) -> DataFrame:
    """Return (doc_id, row_no, names, tokens) for every row of the sections that are valid tables."""
    row_lines = r"filter(split(text, '\n'), (line, i) -> i > 0 and line != '')"
    return (
        _select_chosen_parts(parts)
        .filter("max_width = size(names)")
        .selectExpr(
            "doc_id",
            "names",
            "rows_before",
            f"posexplode({row_lines}) as (position, line)",
        )
        .select(
            "doc_id",
            expr("int(rows_before + position) as row_no"),
            "names",
            tokens("line").alias("tokens"),
        )
    )


def heading_names(parts: DataFrame) -> DataFrame:
    """Return (doc_id, name, repeated) for each distinct heading of the sections that are valid tables."""
    return (
        _compute_part_metadata(parts)
        .filter("chosen and opens and max_width = size(names)")
        .selectExpr("doc_id", "explode(names) as name")
        .groupBy("doc_id", "name")
        .agg(expr("count(*) > 1 as repeated"))
    )


def text_cells(parts: DataFrame) -> DataFrame:
    """Return `text_rows` in long format as (doc_id, row_no, col_idx, name, value), padding short rows with nulls."""
    return (
        text_rows(parts)
        .selectExpr(
            "doc_id",
            "row_no",
            "posexplode(arrays_zip(names, tokens)) as (col_idx, cell)",
        )
        .selectExpr(
            "doc_id", "row_no", "col_idx", "cell.names as name", "cell.tokens as value"
        )
    )


def wide_text_rows(
    parts: DataFrame, headings: dict[str, str] = TRADE_HEADINGS
) -> DataFrame:
    """Return `text_rows` with one column per heading, plus `n_other`, the number of unmapped values."""
    values = [
        get("tokens", array_position("names", heading).cast("int") - 1).alias(column)
        for column, heading in headings.items()
    ]
    n_mapped = size(array_compact(array(*headings)))
    return (
        text_rows(parts)
        .select("doc_id", "row_no", *values, size("tokens").alias("n_values"))
        .withColumn("n_other", col("n_values") - n_mapped)
        .drop("n_values")
    )


def extract_sections(
    chunks: DataFrame, markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Return (doc_id, section_no, start_page, n_lines, section) for every section in `text_chunks`.

    Each document is split into segments on the end marker. A section runs from a segment's first start
    marker to the segment's end, provided an end marker follows. Chunk summaries propagate state across
    chunk boundaries: whether a section is open, and how many have been closed.
    """
    if markers.overlap:
        raise ValueError(
            "to tell sections apart, the start marker must not be able to begin inside the end marker"
        )
    segments = split(
        "text", "".join(f"\\x{{{ord(character):x}}}" for character in markers.closing)
    )
    chunks = chunks.select(
        "doc_id",
        "chunk",
        expr(
            "transform(pages, p -> struct(p.page, length(p.text) as n_chars)) as pages"
        ),
        segments.alias("stretches"),
    ).withColumn(
        "starts", transform("stretches", lambda segment: instr(segment, markers.start))
    )

    preceding = "over (partition by doc_id order by chunk rows between unbounded preceding and 1 preceding)"
    is_open_at_end = "case when element_at(starts, -1) > 0 then true when size(starts) > 1 then false end"
    n_closed = "size(filter(starts, (at, i) -> i < size(starts) - 1 and (at > 0 or i = 0 and is_open)))"
    chunk_state = (
        chunks.selectExpr(
            "doc_id",
            "chunk",
            "starts",
            f"last({is_open_at_end}, true) {preceding} <=> true as is_open",
        )
        .selectExpr("*", f"{n_closed} as n_closed")
        .selectExpr(
            "doc_id",
            "chunk",
            "is_open",
            f"coalesce(sum(n_closed) {preceding}, 0) as closed_before",
            "sum(n_closed) over (partition by doc_id) as n_sections",
        )
    )

    preceding = "over (partition by doc_id, chunk order by i rows between unbounded preceding and 1 preceding)"
    start_page = """
        aggregate(pages, struct(int(null) as page, chars_before + at as remaining),
                  (found, p) -> if(found.remaining > 0, struct(p.page, found.remaining - p.n_chars as remaining), found)
        ).page
    """
    return (
        join_summaries(chunks, chunk_state, ["doc_id", "chunk"])
        .selectExpr(
            "* except (stretches, starts)", "posexplode(stretches) as (i, text)"
        )
        .withColumns(
            {"at": instr("text", markers.start), "continues": expr("i = 0 and is_open")}
        )
        .selectExpr(
            "*",
            f"coalesce(sum(length(text) + {len(markers.closing)}) {preceding}, 0) as chars_before",
        )
        .filter("continues or at > 0")
        .selectExpr(
            "doc_id",
            "chunk",
            "n_sections",
            f"int(closed_before + count(*) {preceding}) as section_no",
            f"if(continues, null, {start_page}) as start_page",
            "if(continues, text, substr(text, at)) as text",
        )
        .filter("section_no < n_sections")
        .groupBy("doc_id", "section_no")
        .agg(expr("max(start_page) as start_page"), expr(f"{_JOINED_TEXT} as section"))
        .selectExpr(
            "doc_id",
            "section_no",
            "start_page",
            r"bigint(regexp_count(section, '\n') + 1) as n_lines",
            "section",
        )
    )
