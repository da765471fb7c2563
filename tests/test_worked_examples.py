"""Tests with hand-computed results, for jobs whose reference SQL is as complex as the job itself."""

from datetime import date, datetime
from decimal import Decimal

from docgrid.plans import layouts, queue, stored, text
from tests.support import assert_same


def march_date(day: int) -> datetime:
    return datetime(2024, 3, day)


def trade(load_id: int, row_no: int, load_day: int, **cells: str) -> dict:
    return {
        "load_id": load_id,
        "row_no": row_no,
        "insertion_date": march_date(load_day),
        **cells,
    }


def test_note_history_adds_version_only_when_trades_change(spark, make_data):
    rows = [
        trade(9, 0, 1, nr_nota="7", preco="1.000,5"),
        trade(2, 0, 2, nr_nota=" 7 ", preco="1000,50", taxa="1"),
        trade(3, 0, 3, nr_nota="7", preco="1000,50"),
        *[trade(3, 1, 3, nr_nota="7", preco="2")] * 2,
        trade(4, 0, 3, nr_nota="7", preco="1000,50"),
        trade(5, 0, 4, preco="1"),
    ]
    expected = [
        ("7", 1, 9, march_date(1), march_date(3), 1, 2),
        ("7", 2, 3, march_date(3), march_date(3), 2, 1),
        ("7", 3, 4, march_date(3), None, 1, 1),
    ]
    assert_same(stored.note_history(spark, make_data(stored_trades=rows)), expected)


def test_positions_accumulate_by_trade_date_using_latest_loads(spark, make_data):
    contract = {"conta": "1", "mercadoria": "dol", "vcto": "01/04/2024"}
    rows = [
        trade(
            1, 0, 1, nr_nota="a", cv="C", qtde="99", data_pregao="05032024", **contract
        ),
        trade(
            2,
            0,
            2,
            nr_nota="a",
            cv="C",
            qtde="10",
            taxa="1,5",
            data_pregao="05032024",
            **contract,
        ),
        trade(
            2,
            1,
            2,
            nr_nota="a",
            cv="v",
            qtde="3",
            taxa="0,25",
            data_pregao="05/03/2024",
            **contract,
        ),
        trade(
            3,
            0,
            9,
            nr_nota="b",
            cv="V",
            qtde="1.000",
            data_pregao="04032024",
            **contract,
        ),
        trade(
            3, 1, 9, nr_nota="b", cv="V", qtde="-5", data_pregao="04032024", **contract
        ),
    ]
    expected = [
        (date(2024, 3, 4), -1000, -1000, 0),
        (date(2024, 3, 5), 7, -993, Decimal("1.75")),
    ]
    positions_df = stored.account_positions(spark, make_data(stored_trades=rows))
    assert_same(
        positions_df, [("1", "DOL", date(2024, 4, 1), *row) for row in expected]
    )


def test_reconciles_each_load_against_summary_net_total(spark, make_data):
    rows = [
        trade(load_id, 0, 1, valor="1.000,00", dc="C", taxa="0,50")
        for load_id in (1, 1, 2, 3, 4)
    ]
    rows += [
        trade(1, 1, 1, valor="300", dc="d"),
        trade(1, 2, 1, valor="77", dc="?", taxa="1"),
    ]
    summary_nets = [
        (1, 0, "1,00"),
        (1, 1, "698,50"),
        (1, 2, ""),
        (2, 0, "999"),
        (3, 0, "n/a"),
        (5, 0, "-2"),
    ]
    summaries = [
        trade(load_id, row_no, 1, liquido=net) for load_id, row_no, net in summary_nets
    ]
    computed_net = Decimal("999.50")
    expected = [
        (1, Decimal("698.50"), Decimal("698.50"), 0, "match"),
        (2, computed_net, 999, Decimal("-0.50"), "mismatch"),
        (3, computed_net, None, None, "unreadable"),
        (4, computed_net, None, None, "no_summary"),
        (5, None, -2, None, "no_trades"),
    ]
    data_dir = make_data(stored_trades=rows, stored_summaries=summaries)
    assert_same(stored.reconcile_note_totals(spark, data_dir), expected)


def test_queue_depth_counts_each_message_once(spark, make_data):
    def make_ts(minute: int, second: int = 0) -> datetime:
        return datetime(2024, 12, 2, 10, minute, second)

    deliveries = [
        ("a1", "a", make_ts(0, 5)),
        ("a2", "a", make_ts(1)),
        ("b1", "b", make_ts(0, 59)),
        ("c1", "c", make_ts(7, 30)),
    ]
    messages = [
        (handle, message_id, "", sent_at, sent_at)
        for handle, message_id, sent_at in deliveries
    ]
    acks = [
        ("a2", make_ts(3, 10)),
        ("a1", make_ts(5)),
        ("c1", make_ts(6)),
        ("unknown", make_ts(2)),
    ]
    expected = [(make_ts(0), 2, 0, 2), (make_ts(3), 0, 1, 1), (make_ts(7), 1, 1, 1)]
    assert_same(
        queue.queue_depth(spark, make_data(queue_messages=messages, queue_acks=acks)),
        expected,
    )


def test_splits_bundle_where_note_number_changes(spark, make_data):
    note_numbers_by_page = {
        1: None,
        2: "10",
        3: None,
        300: "10",
        301: "11",
        900: None,
        901: "10",
    }
    header = "Nr. Nota Folha Data Pregão CONTA"
    pages = [
        (1, page, number and f"{header}\n{number} 1 02/12/2024 7-3")
        for page, number in note_numbers_by_page.items()
    ]
    expected = [
        (1, 0, None, 1, 1, 1),
        (1, 1, "10", 2, 300, 3),
        (1, 2, "11", 301, 900, 2),
        (1, 3, "10", 901, 901, 1),
    ]
    assert_same(
        text.split_bundled_notes(spark, make_data(page_texts=pages + pages[:2])),
        expected,
    )


def test_learned_separators_shift_by_layout_offset(spark, make_data):
    offsets = [0, -1, -5000, 10**10]
    columns = [(0, 20, "C"), (50, 70, "x"), (100, 10**9, "y")]
    fragments = [
        (doc_id, 1, seq, x0 + offset, x1 + offset, 100, value)
        for doc_id, offset in enumerate(offsets)
        for seq, (x0, x1, value) in enumerate(columns)
    ]
    labels = [(doc_id, str(offset), "train") for doc_id, offset in enumerate(offsets)]
    expected = [
        (str(offset), separator_idx, x + offset)
        for offset in offsets
        for separator_idx, x in enumerate([35, 85])
    ]
    assert_same(
        layouts.learn_separators(
            spark, make_data(text_fragments=fragments, layout_labels=labels)
        ),
        expected,
    )
