"""Decode PDF bytes into page text, positioned text fragments and line segments.

Python only splits each file into encoded page content streams and, after repartitioning, decodes
them one at a time. Operator parsing, unescaping and line assembly run as Spark expressions over
one row per page.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    char,
    conv,
    decode,
    expr,
    length,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    substr,
    transform,
    translate,
    when,
)

from docgrid.functions.evaluation import evaluate_once
from docgrid.operators.pages import TOLERANCE
from docgrid.operators.tasks import flat_map
from docgrid.sources.pdf_streams import extract_page_streams, unpack
from docgrid.storage import stage

# A decoder converts a file's bytes into pages, each a sequence of (x0, x1, y0, text) in drawing order.
Piece = tuple[float, float, float, str]
Decoder = Callable[[bytes], Iterable[Iterable[Piece]]]

# Width of a Courier character as a fraction of the font size.
CHARACTER_WIDTH = 0.6
PAGES_PER_BATCH = 16

# Content stream patterns for text fragments, stroked lines or rectangles, and unsupported text operations.
_NUMBER = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\s++"
_PLAIN = r"[^\\()]++|\\."
_PIECE = rf"BT\s++/[^\s(]++\s++{_NUMBER}Tf\s++{_NUMBER * 2}Td\s*+\((?:{_PLAIN}|\((?:{_PLAIN})*+\))*+\)\s*+Tj\s++ET"
_STROKE = rf"(?<!\S){_NUMBER * 2}(?:m\s++{_NUMBER * 2}l|{_NUMBER * 2}re)\s++S(?!\S)"
_OTHER_TEXT = r"""[)>\]]\s*+(?:T[jJ]|['"])"""
_ESCAPE_PATTERN = r"\\[0-7]{1,3}|\\."

# Backslash escape letters and the control characters they map to.
_ESCAPE_LETTERS, _CONTROLS = "nrtbf", "\n\r\t\b\f"

# WinAnsi differs from Latin-1 only in the codes 128 to 159.
_WIN_ANSI = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}

_STREAM_SCHEMA = (
    "file_id bigint, page int, status string, locked boolean, stream binary"
)
_PAGE_SCHEMA = """
    file_id bigint, page int, status string, locked boolean, error string,
    pieces array<struct<x0: double, x1: double, y0: double, text: string>>,
    segments array<struct<x0: double, y0: double, x1: double, y1: double>>
"""


def classify_file() -> Column:
    """Classify a file's `content` as 'empty', 'not_pdf', 'truncated' or 'pdf' without parsing it."""
    return expr(r"""
        case when length(content) = 0 then 'empty'
             when not startswith(content, binary('%PDF-')) then 'not_pdf'
             when decode(content, 'ISO-8859-1') not rlike r'%%EOF[\r\n]*+\z' then 'truncated'
             else 'pdf' end
    """)


def _split_file(file_id: int, content: bytes, password: str | None) -> Iterator[tuple]:
    status, locked, pages = extract_page_streams(content, password)
    for page, stream_fields in (
        enumerate(pages, 1) if pages else [(0, (b"", None, False))]
    ):
        yield file_id, page, status, locked, *stream_fields


def _unpack_page(*values) -> Iterator[tuple]:
    yield *values[:-3], unpack(*values[-3:])


def _unescape(literal: Column) -> Column:
    def unescape_token(token: Column) -> Column:
        code = substr(token, lit(2))
        return (
            when(~token.startswith("\\"), token)
            .when((code >= "0") & (code < "8"), char(conv(code, 8, 10).cast("int")))
            .otherwise(translate(code, _ESCAPE_LETTERS, _CONTROLS))
        )

    tokens = regexp_extract_all(literal, lit(rf"(?s){_ESCAPE_PATTERN}|[^\\]+"), 0)
    latin1 = when(
        literal.contains("\\"), array_join(transform(tokens, unescape_token), "")
    ).otherwise(literal)
    return translate(latin1, "".join(_WIN_ANSI), "".join(_WIN_ANSI.values()))


def _parse_fragments() -> Column:
    """Parse each 'BT /F1 size Tf x y Td (text) Tj ET' in `drawn` into (x0, x1, y0, text)."""
    text_objects = expr(r"""
        transform(filter(drawn, d -> startswith(d, 'BT')), d -> struct(
            split(substring_index(d, '(', 1), r'\s+') as words,
            substr(left(d, length(d) - length(substring_index(d, ')', -1)) - 1), instr(d, '(') + 1) as literal))
    """)

    def parse_operands(text_obj: Column) -> Column:
        numbers = (
            text_obj["words"][i].cast("double").alias(name)
            for name, i in {"size": 2, "x": 4, "y": 5}.items()
        )
        return struct(*numbers, _unescape(text_obj["literal"]).alias("text"))

    def to_fragment(parsed: Column) -> Column:
        x1 = parsed["x"] + CHARACTER_WIDTH * parsed["size"] * length(parsed["text"])
        return struct(
            parsed["x"].alias("x0"),
            x1.alias("x1"),
            parsed["y"].alias("y0"),
            parsed["text"].alias("text"),
        )

    return transform(transform(text_objects, parse_operands), to_fragment)


def _parse_segments() -> Column:
    """Parse `drawn` into (x0, y0, x1, y1) segments: one per 'x y m a b l S' and four per 'x y a b re S'."""

    def path_sql(*vertices: tuple[str, str]) -> str:
        edges = zip(vertices, vertices[1:])
        return ", ".join(
            f"struct({x0} as x0, {y0} as y0, {x1} as x1, {y1} as y1)"
            for (x0, y0), (x1, y1) in edges
        )

    start = ("s.x", "s.y")
    right = "s.x + s.a"
    top = "s.y + s.b"
    line = path_sql(start, ("s.a", "s.b"))
    rect = path_sql(start, (right, "s.y"), (right, top), ("s.x", top), start)
    return expr(rf"""
        flatten(transform(
            transform(transform(filter(drawn, d -> endswith(d, 'S')), d -> array_remove(split(d, r'\s+'), 'm')),
                      w -> struct(double(w[0]) as x, double(w[1]) as y, double(w[2]) as a, double(w[3]) as b,
                                  w[4] = 'l' as is_line)),
            s -> if(s.is_line, array({line}), array({rect}))))
    """)


def _spread(pages: DataFrame) -> DataFrame:
    """Repartition pages into at least one partition per core, since their compressed size understates their cost."""
    spark = pages.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
    return pages.repartition(
        n_partitions, "file_id", expr(f"page div {PAGES_PER_BATCH}")
    )


def _read_pages(files: DataFrame, password: Column) -> DataFrame:
    contents = files.select("file_id", "content", password)
    encoded_streams = flat_map(
        contents, _split_file, f"{_STREAM_SCHEMA}, key binary, compressed boolean"
    )
    draw_ops = regexp_extract_all(
        decode("stream", "ISO-8859-1"), lit(f"(?s){_PIECE}|{_STROKE}|{_OTHER_TEXT}"), 0
    )
    error = expr("""
        case when status != 'ok' then 'the file is ' || status
             when drawn is null then 'page ' || page || ' is damaged'
             when exists(drawn, d -> left(d, 1) in (')', '>', ']')) then 'page ' || page || ' has text of another form'
        end
    """)
    return (
        flat_map(_spread(encoded_streams), _unpack_page, _STREAM_SCHEMA)
        .withColumn("drawn", evaluate_once(draw_ops))
        .withColumns(
            {
                "error": error,
                "pieces": _parse_fragments(),
                "segments": _parse_segments(),
            }
        )
        .drop("stream", "drawn")
    )


def _read_pages_with_decoder(files: DataFrame, decoder: Decoder) -> DataFrame:
    def decode_file(file_id: int, content: bytes) -> Iterator[tuple]:
        page = 0
        try:
            for page, fragments in enumerate(decoder(content), 1):
                # Raise conversion errors here rather than in Arrow, so that they fail only this file.
                validated = [
                    (float(x0), float(x1), float(y0), text.encode().decode())
                    for x0, x1, y0, text in fragments
                ]
                yield file_id, page, "ok", False, None, validated, []
            if not page:
                raise ValueError("the file has no pages")
        except Exception as error:
            yield file_id, page + 1, "unreadable" if content else "empty", False, repr(
                error
            ), None, None

    return _spread(
        flat_map(files.select("file_id", "content"), decode_file, _PAGE_SCHEMA)
    )


def decode_files(
    files: DataFrame, decoder: Decoder | None = None, password: Column | None = None
) -> DataFrame:
    """Decode files (file_id, content) into one (file_id, page, status, locked, error, pieces, segments) row per page.

    `pieces` and `segments` are in drawing order. If any page cannot be fully read, its file produces a single
    row with page 0 and the first `error`. A custom `decoder` replaces the built-in parser; it produces no
    segments, and its exceptions are recorded in `error`. Pages are staged so they are decoded only once.
    """
    password = lit(None).cast("string") if password is None else password
    pages = stage(
        _read_pages_with_decoder(files, decoder)
        if decoder
        else _read_pages(files, password)
    )
    first_errors = (
        pages.dropna(subset="error")
        .groupBy("file_id")
        .agg(min_by("error", "page").alias("error"))
    )
    return (
        pages.drop("error")
        .join(stage(first_errors), "file_id", "left")
        .filter("error is null or page <= 1")
        .selectExpr(
            "file_id",
            "if(error is null, page, 0) as page",
            "if(error is null or status != 'ok', status, 'unreadable') as status",
            "locked",
            "error",
            *(
                f"if(error is null, {name}, null) as {name}"
                for name in ("pieces", "segments")
            ),
        )
    )


def page_text() -> Column:
    """Concatenate `pieces` in drawing order, with a newline where the baseline changes and a space otherwise."""
    separator_sql = rf"case when i = 0 then '' when abs(p.y0 - pieces[i - 1].y0) > {TOLERANCE} then '\n' else ' ' end"
    return expr(
        f"array_join(transform(pieces, (p, i) -> {separator_sql} || p.text), '')"
    ).alias("text")


def explode_in_drawing_order(
    pages: DataFrame, key_column: str, array_column: str
) -> DataFrame:
    """Explode the `pieces` or `segments` of decoded pages into (key_column, page, seq, ...) rows."""
    return (
        pages.selectExpr(
            key_column, "page", f"posexplode_outer({array_column}) as (seq, item)"
        )
        .filter("seq is not null")
        .select(key_column, "page", "seq", "item.*")
    )
