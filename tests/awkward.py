"""Small input tables that are dense in edge cases. All data, including the corrupted text, is synthetic.

Page and row numbers have gaps, so that even short documents and loads span several blocks.
"""

import json
from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from random import Random
from urllib.parse import quote

from tests.pdf_writer import write_pdf

# Just before daylight saving time starts in New York, which skips an hour.
START = datetime(2024, 3, 10, 1, 30)

N_DOCUMENTS = 160
LABEL_LINE = "Nr. Nota\tFolha  Data Pregão\xa0CONTA"
TEXT_SNIPPETS = [
    "C/V",
    "C",
    "/V",
    "\n",
    "\n",
    "\r\n",
    "\nPosição Ajuste",
    "Posição Ajuste",
    "\n Posição Ajuste",
    " a",
    " Preço",
    " Tipo",
    "\xa0",
    "\x1c",
    "\u2028",
    "\u200b",
    "😀",
]
CELL_TEXTS = [
    "C/V",
    "Preço",
    "Prec\u0327o",
    "Nr. Nota",
    "Nº",
    "Débitos",
    "Taxas",
    "n.",
    "%",
    "1.234,56",
    "7",
    "-0,5",
    " x ",
    "x\n",
    "\xa0",
    "",
    None,
]
BAD_BODIES = [
    "",
    "null",
    "prose",
    "[]",
    "{}",
    '"text"',
    '{"Records":[]}',
    '{"Records":null}',
    '{"Records":{"s3":1}}',
    '{"Records":[{"s3":{"object":{"key":"doc 1.pdf"',
    "{'Records':[]}",
    '{"Records":[]} trailing',
    '{"Records":[]}]',
    '{"Records":[]},{}',
    '[{"Records":[{"s3":{"object":{"key":"x"}}}]}]',
    '{"records":[{"s3":{"object":{"key":"x"}}}]}',
]
EDGE_CASE_KEYS = [
    "",
    " ",
    "100%",
    "%zz%41",
    "%2528",
    "a%2B%281%29",
    "%ff%C3%A7",
    "%ed%a0%80",
    "%F0%9F%98",
    "%C3ç",
    5,
    None,
    {},
]
EDGE_CASE_CELLS = [
    None,
    "",
    "\xa0",
    "1,234",
    "1.2.3,4",
    "-0,50",
    "+1",
    "٣",
    "9" * 14,
    "31/02/2024",
    "01/012024",
    "01011899",
    "ß",
    'a "b";\\,\r\nc\rd\n',
    '"',
    '""',
    "\\N",
    "#x",
]


def _random_increasing_ints(rng: Random, count: int, max_step: int) -> list[int]:
    return list(
        accumulate(
            rng.choice([1, 1, 1, 2, max_step // 2, max_step]) for _ in range(count)
        )
    )


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(
        seconds=30 * rng.randrange(400), microseconds=rng.choice([0, 0, 0, 1, 500_000])
    )


def _make_note_text(rng: Random) -> str:
    if rng.random() < 0.4:
        return "".join(rng.choices(TEXT_SNIPPETS, k=rng.randrange(25)))
    rows = [
        rng.choice(["C 1 2", "C 1 2", "V\t3\u20034\r", "C 1", " ", "", "7"])
        for _ in range(rng.randrange(6))
    ]
    fields = (
        f"{rng.randrange(200)} 1 28/06/2024 {rng.choice(['70001-3', '70001-3', ''])}"
    )
    heading = rng.choice(["C/V Preço Tipo", "xC/V Tipo Tipo", "C/V Obs"])
    return "\n".join(
        [LABEL_LINE, fields, heading, *rows, "Posição Ajuste", rng.choice(["", "fim"])]
    )


def _make_page_texts(rng: Random) -> list[tuple]:
    rows, documents = [], []
    for doc_id in range(5, N_DOCUMENTS + 5):
        notes = rng.choice(documents) if documents and rng.random() < 0.2 else None
        documents.append(
            notes or [_make_note_text(rng) for _ in range(rng.randint(1, 4))]
        )
        pages = []
        for note in documents[-1]:
            page_breaks = sorted(
                rng.randint(0, len(note)) for _ in range(rng.choice([0, 0, 0, 2, 12]))
            )
            pages += [
                note[a:b] or rng.choice(["", None])
                for a, b in pairwise([0, *page_breaks, len(note)])
            ]
        rows += [
            (doc_id, page, text)
            for page, text in zip(_random_increasing_ints(rng, len(pages), 256), pages)
        ]
    return rows


def _make_rules() -> list[dict]:
    base = {
        "name": "Padrao",
        "flavor": "stream",
        "pages": "1-end",
        "strip_text": "./n",
        "header_areas": ["0,100,50,80"],
        "header_columns": ["10, 30"],
        "main_areas": ["0, 70 ,50,30"],
        "main_columns": ["30,10,20,20"],
        "small_areas": ["0,30,50,0"],
        "small_columns": ["10,20"],
    }
    variants = {
        "padrao": {},
        "two": {
            "main_areas": ["0,70,50,50", "-5.5,50,50,30"],
            "main_columns": ["10,20", "10,20"],
            "strip_text": None,
        },
        "list": {
            "name": "LÍSTA",
            "small_fix": False,
            "small_sanitize": False,
            "pages": "all",
            "header_pages": "2-end",
        },
        "whole": {
            "name": None,
            "main_areas": [],
            "small_columns": None,
            "pages": " 1 , 3-300,4",
            "strip_text": "",
        },
        "ruled": {"name": "Ruled", "main_flavor": "lattice"},
        "newline": {"pages": "1\n"},
        "spaced": {"small_pages": "1 - 3"},
        "hole": {"main_areas": [None]},
        "uneven": {"main_columns": ["1", "2"]},
        "shout": {"header_flavor": "Stream"},
    }
    return [base | variant | {"rule_key": key} for key, variant in variants.items()]


def _make_fragments(rng: Random) -> list[tuple]:
    rows = []
    for doc_id in range(3, N_DOCUMENTS + 3):
        for page in _random_increasing_ints(rng, rng.choice([1, 1, 2, 5]), 256):
            base_fragments = [
                (15, 96, "Nr. Nota"),
                (35, 96, "Folha"),
                (15, 84, f"{rng.randrange(30)}"),
                (35, 84, f"{page}"),
                (14, 68, "C/V"),
                (24, 68, "Preço"),
                (34, 68, "Tipo"),
                (14, 60, "C"),
                (24, 60, "1"),
                (34, 60, "2"),
                (14, 20, "Débitos"),
                (24, 20, "Taxas"),
                (14, 10, "1.234,56"),
                (24, 10, "7"),
            ]
            fragments = [
                fragment
                for fragment in base_fragments
                if rng.random() < (0.97 if doc_id % 4 else 0.4)
            ]
            for _ in range(rng.choice([0, 0, 2, 25])):
                fragments.append(
                    (
                        rng.randrange(-6, 56, 5),
                        rng.randrange(0, 104, 2),
                        rng.choice(CELL_TEXTS),
                    )
                )
            rng.shuffle(fragments)
            for seq, (x, y, text) in enumerate(fragments):
                rows.append((doc_id, page, seq, x, x + rng.choice([2, 2, 8]), y, text))
    return rows


def _make_ruling_lines(rng: Random) -> list[tuple]:
    rows = []
    for doc_id in range(30):
        for seq in range(rng.randrange(40)):
            x = rng.randrange(0, 60, 2)
            y = rng.randrange(100)
            length = rng.randrange(-40, 41, 5)
            dx, dy = rng.choice(
                [(length, 0), (length, 0), (0, length), (0, length), (length, length)]
            )
            rows.append((doc_id, 1, seq, x, y, x + dx, y + dy))
    return rows


def _make_objects(rng: Random) -> list[tuple]:
    rule_keys = (
        [None] * 8
        + ["two", "list", "whole"] * 3
        + [rule["rule_key"] for rule in _make_rules()]
        + ["", "PADRAO"]
    )
    names = ["doc {}.pdf", "ação+{} (1).pdf", "50%/{}.pdf"]
    sizes, uploaders = [0, 9], [*"abcdefg", None]
    return [
        (
            i,
            rng.choice(names).format(i),
            rng.choice(sizes),
            _random_timestamp(rng),
            rng.choice(uploaders),
            rng.choice(rule_keys),
        )
        for i in range(N_DOCUMENTS)
    ]


def _make_messages(rng: Random, keys: list[str]) -> list[tuple]:
    def make_record():
        key = quote(rng.choice(keys)).replace("%20", rng.choice(["%20", "%20", "+"]))
        if rng.random() < 0.1:
            return rng.choice(
                [
                    None,
                    5,
                    "text",
                    [],
                    {"s3": "text", "eventName": "Put"},
                    {"s3": {"object": []}},
                ]
            )
        times = [
            "2024-03-10T02:10:09.541Z",
            "2024-12-02T13:10:09Z",
            "2024-02-30T00:00:00Z",
            "2024-12-02",
            7,
        ]
        return {
            "eventName": rng.choice(["Put", 1, None]),
            "eventTime": rng.choice(times),
            "s3": {
                "bucket": rng.choice([{"name": "notes"}, {"name": True}, "notes"]),
                "object": {
                    "key": rng.choice(EDGE_CASE_KEYS) if rng.random() < 0.2 else key,
                    "size": rng.choice([3, "3", 3.5, 10**20]),
                },
            },
        }

    notifications = [
        {"Records": [make_record() for _ in range(rng.choice([1, 1, 3]))]}
        for _ in range(260)
    ]
    bodies = BAD_BODIES + list(map(json.dumps, notifications))
    return [
        (
            f"h{i}",
            f"m{rng.randrange(200)}",
            body,
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for i, body in enumerate(bodies)
    ]


def _make_stored_rows(rng: Random) -> tuple[list[tuple], list[tuple]]:
    def cell(*typical_values: str):
        return (
            rng.choice(EDGE_CASE_CELLS)
            if rng.random() < 0.08
            else rng.choice(typical_values)
        )

    trades, summaries, batches = [], [], []
    for load_id in _random_increasing_ints(rng, 150, 8192):
        day = datetime(2024, rng.choice([1, 3]), 10)
        note = rng.randrange(20, 45)
        new_batch = [
            (
                cell("C", " v"),
                cell("QXAL", "zkum ", ""),
                cell("15/01/2025", "15012025", ""),
                cell("2", "1.000"),
                cell("1,5"),
                cell("Normal"),
                cell("3,00", "1.500"),
                cell("D", "c"),
                cell("0,60"),
            )
            for _ in range(rng.randint(1, 5))
        ]
        batches.append(
            rng.choice(batches[:2]) if batches and rng.random() < 0.6 else new_batch
        )
        for row_no, trade in zip(
            _random_increasing_ints(rng, len(batches[-1]), 8192), batches[-1]
        ):
            header = (
                cell(f"{note}", f" {note}"),
                "1",
                cell("28/06/2024", "29062024"),
                cell("7-3"),
            )
            trades.append((load_id, row_no, *trade, *header, day))
        for row_no in range(rng.randrange(3)):
            summaries.append(
                (
                    load_id,
                    row_no,
                    "",
                    "",
                    "",
                    cell("-3,60", "2,40", ""),
                    f"{note}",
                    "1",
                    "",
                    "",
                    day,
                )
            )
    return trades, [
        *summaries,
        (-1, 0, "", "", "", "1", "1", "1", "", "", datetime(2024, 1, 1)),
    ]


def _make_files() -> list[tuple]:
    valid_pdf = write_pdf([[(14, 68, "C/V")]])
    files = {
        "a.pdf": valid_pdf,
        "_b:[1]*.PDF": valid_pdf,
        "../c.pdf": valid_pdf + b"\r\n",
        "d.txt": valid_pdf,
        ".pdf": b"",
        "e" * 300 + ".pdf": valid_pdf[:40],
        "f.pdf\n": valid_pdf,
        "g.pdf.gz": valid_pdf,
        "h.pdf": b"plain text",
        "i.pdf": b"",
    }
    return [
        (i - 2, name, START, None, content)
        for i, (name, content) in enumerate(files.items())
    ]


def tables(seed: int) -> dict[str, list]:
    rng = Random(seed)

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    objects = _make_objects(rng)
    messages = _make_messages(rng, [row[1] for row in objects])
    delays = [timedelta(seconds=seconds) for seconds in (-5, 1, 30, 30.000001, 3600)]
    acks = [
        (row[0], row[4] + rng.choice(delays)) for row in rng.choices(messages, k=150)
    ] + [("unknown", START)]
    trades, summaries = _make_stored_rows(rng)
    target_columns = {
        "fatura_padrao": ["cv", "preco", "tipo", "nr_nota", "folha", "obs"],
        "fatura_lísta_small": [
            "0",
            "1",
            "2",
            "Nr Nota",
            "Folha",
            "folha",
            "doc_id",
            "a.b`c",
        ],
        "fatura_unused": ["cv"],
    }
    return {
        "queue_messages": messages,
        "queue_acks": with_duplicates(acks),
        "bucket_objects": objects,
        "page_texts": with_duplicates(_make_page_texts(rng)),
        "text_fragments": with_duplicates(_make_fragments(rng)),
        "ruling_lines": with_duplicates(_make_ruling_lines(rng)),
        "pdf_files": _make_files(),
        "extraction_rules": _make_rules(),
        "target_columns": [
            (table, name, name != "obs")
            for table, names in target_columns.items()
            for name in names
        ],
        "stored_trades": with_duplicates(trades),
        "stored_summaries": with_duplicates(summaries),
        "layout_labels": [
            (i, rng.choice("ab"), rng.choice(["train", "test"])) for i in range(60)
        ],
    }
