"""Small synthetic test tables with a high proportion of edge cases.

Keys and timestamps have low cardinality, so ties are frequent. Timestamps fall on day, month and reporting period
boundaries, about one value in twelve is null, and rows are delivered up to three times.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import day, utc_timestamp, write_tables

LISTED_SKUS = [
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "G",
    "H",
    "I",
    "J",
    "K",
    "L",
    "",
    "茶",
    "Ａ",
    "\U0001f375",
]
SKUS = ["A"] * 8 + LISTED_SKUS + ["a", "A ", "unlisted"]
CHANNELS = (
    ["online"] * 6
    + ["retail"] * 3
    + ["wholesale", "others", "marketplace", "Staff ", "", " ", "None"]
)
CHANNELS += [
    " Retail ",
    "\u3000Online\t",
    "\x1fOTHERS\x85",
    "WHOLESALE\u2028",
    "online\u200b",
    "ＯＮＬＩＮＥ",
]
DAYS = """
    2022-12-31 2023-01-01 2023-03-12 2023-07-15 2023-12-31 2024-01-01 2024-02-29 2024-09-30 2024-10-01 2024-10-27
    2024-10-28 2024-11-28 2024-11-29 2024-12-31 2025-01-01 2025-04-30 2025-05-01 2025-06-30 2025-07-01 2025-07-29
    2025-07-30 2025-07-31 2025-08-31 2025-09-30 2025-10-01 2025-10-27 2025-10-28 2025-10-29 2025-11-30 2025-12-31
""".split()
DUE_DAYS = (
    DAYS + ["2025-10-31", "2025-11-01", "2026-01-15", "2026-04-30", "2026-05-01"] * 4
)
TIMES = ["00:00:00", "12:00:00", "23:59:59.999999"]
PRICES = ["0", "0.01", "2.50", "9.99", "10", "10", "1234.56"]
MONTH_TEXTS = """
    2025-01-31|2025-1-5| 2025-7 |2025/09/30|20250430|7/31/2025|2025-10-01T00:30:00+09:00|2025-06-30 21:00:00-05:00
    2025-08-31T23:59:59.250Z|2025-05-01 00:00:00|2024-12-31|9999-12-31|2025-02-30|28/10/2025|2025|2025-10-28 junk|
""".strip().replace("\n    ", "|").split("|")
NUMBER_TEXTS = (
    "2| 2 |2.0|+7|.5|5.|1e3|0|-0|-3|inf|-Infinity|NaN|1,000|1d|0x1p3|１２|".split("|")
)
HEADERS = [
    "sku channel month qty returns",
    "month qty sku",
    "channel memo sku month returns qty qty",
    "sku Channel month Qty returns",
    "code channel month qty",
    "sku channel",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def choice_or_null(choices):
        return None if rng.random() < 0.08 else rng.choice(choices)

    def random_timestamp():
        return utc_timestamp(f"{rng.choice(DAYS)} {rng.choice(TIMES)}")

    def make_time_fields(time_column, as_date=False):
        event_time = random_timestamp()
        loaded_at = event_time + timedelta(
            days=rng.choice([0, 0, 0, -1, 1, 3, 4, 5, 6, 30, 31, 75])
        )
        return {
            time_column: choice_or_null([event_time.date() if as_date else event_time]),
            "loaded_at": loaded_at,
        }

    def make_key_fields():
        return {"sku": choice_or_null(SKUS), "channel": choice_or_null(CHANNELS)}

    def add_ids_and_duplicates(id_column, records):
        records_with_ids = [
            {id_column: record_id, **record}
            for record_id, record in enumerate(records, 1)
        ]
        duplicated = [
            record
            for record in records_with_ids
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
        ]
        return rng.sample(duplicated, len(duplicated))

    lines = [
        {
            **make_key_fields(),
            **make_time_fields("shipped_at"),
            "order_id": choice_or_null(range(150)),
            "qty": choice_or_null([-9, -1, 0, 1, 1, 2, 3, 5, 40]),
            "unit_price": choice_or_null(PRICES),
        }
        for _ in range(900)
    ]

    def make_posting():
        line_id = rng.randrange(len(lines)) + 1
        line = lines[line_id - 1]
        record = {
            **make_key_fields(),
            **make_time_fields("posted_at"),
            "line_id": choice_or_null([line_id] * 9 + [-line_id]),
        }
        if line["shipped_at"] and rng.random() < 0.6:
            delay = timedelta(
                hours=rng.choice([-24, 0, 168]), microseconds=rng.choice([-1, 0, 1])
            )
            record["posted_at"] = line["shipped_at"] + delay
        return {
            **record,
            "amount": choice_or_null(
                [(line["qty"] or 0) * Decimal(line["unit_price"] or 0), "10", "-2.50"]
            ),
        }

    def make_report_body():
        header = rng.choice(HEADERS).split()
        choices = {
            "sku": SKUS,
            "channel": [channel for channel in CHANNELS if "\t" not in channel],
            "month": MONTH_TEXTS,
        }
        rows = [
            [rng.choice(choices.get(column, NUMBER_TEXTS)) for column in header]
            for _ in range(rng.randrange(12))
        ]
        rows = [rng.choice([row] * 8 + [row[:-1], row + ["extra"], []]) for row in rows]
        line_ending = rng.choice(["\n", "\r\n"])
        text = line_ending.join("\t".join(row) for row in [header, *rows])
        return choice_or_null(
            [rng.choice(["", "\ufeff"]) + text + rng.choice(["", line_ending])] * 15
            + [""]
        )

    # Add fixed cases to the random rows: a SKU with only returns, and one that ships the maximum INT quantity twice.
    base_sale = {
        "channel": "online",
        "shipped_at": utc_timestamp("2025-09-01"),
        "unit_price": 9,
    }
    lines += [
        {**base_sale, "sku": "returned", "qty": -4},
        *[{**base_sale, "sku": "bulk", "qty": 2**31 - 1}] * 2,
    ]
    receipts = [
        {
            **make_time_fields("received_on", as_date=True),
            "po_line_id": choice_or_null(range(130)),
            "sku": choice_or_null(SKUS),
            "qty": choice_or_null([-5, 0, 1, 6, 12, 12, 50]),
            "unit_cost": choice_or_null(PRICES),
        }
        for _ in range(450)
    ]
    receipts += [
        {
            "sku": "bulk",
            "received_on": day("2025-08-01"),
            "qty": 2**31 - 1,
            "unit_cost": "7.77",
        }
    ] * 5
    revisions = [
        {
            "po_line_id": rng.choice([1, rng.randrange(120), rng.randrange(120)]),
            "revised_at": random_timestamp(),
            "loaded_at": random_timestamp(),
            "status": rng.choice(["open"] * 5 + ["closed", "cancelled", "Open"]),
            "sku": choice_or_null(SKUS),
            "supplier_id": choice_or_null([1, 1, 2, 3]),
            "ordered_on": choice_or_null(DAYS),
            "due_on": choice_or_null(rng.choice([DUE_DAYS, DUE_DAYS[-1:]])),
            "qty": choice_or_null([0, 12, 12, 12, 12, 50]),
        }
        for _ in range(600)
    ]
    # Covers a chain, a chain to an unlisted SKU, a chain into a cycle, and a self-reference.
    successors = {
        "B": "C",
        "C": "D",
        "D": "A",
        "": "A",
        "E": "unlisted",
        "F": "G",
        "G": "H",
        "H": "G",
        "I": "I",
    }
    # Covers a diamond, a duplicate edge with different quantities, zero and null quantities, and kits in or above a cycle.
    kits = [
        ("B", "C", 2),
        ("B", "D", 3),
        ("C", "E", 1),
        ("C", "E", 4),
        ("D", "E", 5),
        ("E", "A", 2),
        ("E", "part", 1),
    ]
    kits += [
        ("A", "B", 0),
        ("L", "A", None),
        ("F", "G", 1),
        ("F", "B", 1),
        ("G", "H", 2),
        ("H", "G", 2),
        ("I", "I", 1),
    ]
    return write_tables(
        output_dir,
        revenue_postings=add_ids_and_duplicates(
            "posting_id", [make_posting() for _ in range(900)]
        ),
        shipment_lines=add_ids_and_duplicates("line_id", lines),
        goods_receipts=add_ids_and_duplicates("receipt_id", receipts),
        plan_revisions=add_ids_and_duplicates("revision_id", revisions),
        stock_transfers=[
            {
                **make_key_fields(),
                "to_channel": choice_or_null(CHANNELS),
                "moved_on": choice_or_null(DAYS),
                "arrived_on": choice_or_null(DAYS),
                "qty": choice_or_null([-1, 0, 2, 7]),
            }
            for _ in range(300)
        ],
        stock_counts=[
            {
                **make_key_fields(),
                "bin_id": rng.randrange(25),
                "counted_at": random_timestamp(),
                "qty": choice_or_null([-1, 0, 3, 20]),
            }
            for _ in range(400)
        ],
        sku_catalog=[
            {
                "sku": sku,
                "category": choice_or_null(["tea", "tea", "lamps", ""]),
                "tags": choice_or_null(
                    [[], [None], ["gift", "gift", "Gift"], ["限定", None, "gift", ""]]
                ),
                "supplier_id": choice_or_null([1, 2, 4]),
                "list_price": choice_or_null(PRICES[3:]),
                "standard_cost": choice_or_null([None, *PRICES[:4]]),
                "pack_size": choice_or_null([-1, 0, 1, 6]),
                "lead_days": choice_or_null([0, 1, 21, 90, 2**31 - 1]),
                "launched_on": choice_or_null(DAYS),
                "replaced_by": successors.get(sku),
            }
            for sku in [*LISTED_SKUS, "bulk", "never traded"]
        ],
        kit_components=[
            {"kit_sku": kit, "component_sku": component, "qty": qty}
            for kit, component, qty in kits + kits[:2]
        ],
        budget_rows=[
            {
                **make_key_fields(),
                "month_text": choice_or_null(MONTH_TEXTS),
                "qty_text": choice_or_null(NUMBER_TEXTS),
                "amount": choice_or_null(PRICES),
                "approved": choice_or_null([True, False]),
            }
            for _ in range(400)
        ],
        report_files=[
            {
                "sender_id": rng.randrange(3),
                "sent_at": utc_timestamp(rng.choice(DAYS[::6])),
                "body": make_report_body(),
            }
            for _ in range(70)
        ],
        buying_budgets=[
            {
                "month": choice_or_null(DUE_DAYS),
                "amount": choice_or_null([*PRICES, "-50"]),
            }
            for _ in range(60)
        ],
    )
