"""Synthetic tables that concentrate edge-case values on a few keys, so rare combinations occur often.

All names, addresses, phone numbers and malformed values are fictitious.
"""

from __future__ import annotations

import hashlib
import random
from datetime import date, datetime, timedelta

from tests.rows import (
    make_assignment,
    make_export_line,
    make_order,
    make_product,
    sheet_row,
)

AMOUNTS = [None] * 8 + [
    "500",
    "500.01",
    "50000",
    "50001",
    "750",
    "75000",
    "0",
    "-20",
    " 750 ",
    "7.5e2",
    "12.345",
    "50",
    "",
]
AMOUNTS += ["NaN", "1,290", "₹490", ".5", "5.", "+3", "1e17", "Infinity", "1e", "1d"]
BAD_TIMES = [
    None,
    "",
    "2025-02-30 10:00",
    "2025-03-09 02:30",
    "2025-3-7 9:5",
    "2026-01-01 24:00",
    " 2026-01-01 10:00",
]
BAD_TIMES += [
    "2026-01-01 10:00:00",
    "17/03/2026 14:05",
    "2025-09-14 00:00",
    "2025-09-13 23:59",
]
CODES = ["GW-OTHER"] * 6 + [
    "CANCEL",
    "DOA-REPL",
    "DUP-PAYMENT",
    "RETURN-QC-OK",
    "gw-other",
    "CANCEL ",
    "",
    None,
]
CODES += ["NA", "unknown", "ALL", "All", 'two\r\n"lines", odd']
TEXTS = [
    None,
    "",
    "...",
    "Done. (SOP 7.1)",
    "ok done",
    "CHARGED\N{NO-BREAK SPACE}\t twice, paid back Rs. 750",
    "please Cancel (500) after hours 22",
    "pkp missed by the courier",
    "box CRUSHED; refund + replacement",
    "incident filed, see TK-7",
    "a dent",
    "colis ÉGARÉ",
    "goodwill rs1234567",
    "replacement was declined",
    "offered a replacement, also shipped",
    "asked about a re-ship",
    'I want a "new one",\r\nwrite to asha.rao@example.com or call +91 00000 00000\\',
    "spoke with MIRA de la Cruz and Émile on 2025-06-21",
    "नमस्ते " * 900 + "cancel",
]
NAMES = [
    "Asha Rao",
    " Mira  de la Cruz ",
    "Émile O'Neil (Snr)",
    "Xu Li",
    "ASHA RAO",
    "",
    None,
]
CLASSES = ["confirmed", "likely", "ambiguous", "not_confirmed"]
TYPED_CLASSES = CLASSES * 3 + [" Confirmed\t", "LIKELY\n", "maybe", "NA", "", " ", None]
TOPICS = ["cancel", "dup_payment", "damaged_wrong", "unknown", None]


def generate_edge_case_tables(
    seed: int = 1, tickets: int = 500
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_date() -> date:
        return date(2025, 7, 1) + timedelta(days=15 * rng.randrange(24))

    def random_timestamp() -> str | None:
        return (
            choice(BAD_TIMES)
            if rng.random() < 0.15
            else f"{random_date()} {choice(['00:00', '12:30', '23:59'])}"
        )

    def random_ticket_id() -> str | None:
        return choice([f"TK-{rng.randrange(tickets + 20)}"] * 15 + [None])

    customers = [f"C{n}" for n in range(40)]
    skus = ["S1", "S2", "S3", "S4"]
    orders = [
        make_order(
            f"O{n}",
            str(random_date()),
            choice([*customers, *["C0"] * 20, None]),
            choice([*skus, None]),
            channel=choice(["web", "app", None]),
        )
        for n in range(120)
    ]
    export_lines = []
    for ticket_number in range(tickets):
        for _ in range(40 if ticket_number == 7 else choice([1, 1, 1, 2, 3])):
            order = choice(orders)
            export_line = make_export_line(
                f"TK-{ticket_number}",
                choice(AMOUNTS),
                choice(["helpdesk", "helpdesk", "legacy_fd", "legacy_fd", "Helpdesk"]),
                created_at=random_timestamp(),
                resolved_at=random_timestamp(),
                status=choice(
                    ["resolved", "resolved", "closed", "open", "Closed", None]
                ),
                customer_id=choice(
                    [order["customer_id"]] * 50 + [choice(customers), "C0", None, " "]
                ),
                order_id=choice(
                    [order["order_id"]] * 6 + [None] * 4 + ["O-unknown", ""]
                ),
                product_sku=choice([order["sku"]] * 8 + ["S1", "S9", None]),
                agent_id=choice(
                    ["A1", "A1", "A1", "A2", "A2", "A3", "A4", "A5", "A9", "", None]
                ),
                transfers=choice(
                    ["0", "4.0", "3.5", " 1", "two", "1e1", "-0", "99999999999", None]
                ),
                csat_score=choice(["5", "5/5", "", None]),
                refund_reason_code=choice(CODES),
                replacement_issued=choice(["N"] * 6 + ["Y", "Y", "y", None]),
                customer_message=choice(TEXTS),
                agent_notes=choice(TEXTS),
                exported_at=datetime(2025, choice([8, 9, 10, 12]), choice([1, 20])),
            )
            export_lines += [export_line] * choice([1] * 9 + [3])
    rng.shuffle(export_lines)

    roster = [
        make_assignment("A1", name="Mira Rao"),
        make_assignment("A2", team="Phone", tier=10),
    ]
    for _ in range(14):
        fields = {
            "name": choice(NAMES),
            "team": choice(["Chat", "Phone", "", None]),
            "site": choice(["North", "South", None]),
        }
        roster.append(
            make_assignment(
                choice(["A2", "A3", "A4", "A5"]),
                str(random_date()),
                choice([None, str(random_date())]),
                tier=choice([1, 2]),
                **fields,
            )
        )

    landed_files = [
        {
            "drop_id": drop_id,
            "file_name": f"{name}.csv",
            "file_text": choice(["", "é\r\n", f"{name}\n"]),
        }
        for drop_id in range(8)
        for name in rng.sample("abcdefg", choice([5, 7]))
    ]
    manifest = [
        {"drop_id": choice([1, 99]), "entry": entry}
        for entry in (None, "", "", "one", "x y z", "00 gone.csv")
    ]
    for file in landed_files[6:]:
        digest = hashlib.sha256(file["file_text"].encode()).hexdigest()
        for manifest_digest in choice(
            [[digest]] * 12 + [[], [digest, digest], [digest.upper()], [digest, "00"]]
        ):
            manifest.append(
                {
                    "drop_id": file["drop_id"],
                    "entry": f" {manifest_digest}\t {file['file_name']}\r",
                }
            )

    return {
        "ticket_export": export_lines,
        "shop_orders": orders,
        "shop_customers": [
            {
                "customer_id": c,
                "name": choice(NAMES),
                "care_plus": choice(["Y", "N", None]),
            }
            for c in customers[:35]
        ],
        "products": [
            make_product("S1", family="buds", product_name='Plank 32", Mini'),
            make_product("S2", "0", family="buds"),
            make_product("S3", None, None),
            make_product("S4", "333.33", "99.99", family="cables"),
        ],
        "agent_roster": roster,
        "review_labels": [
            sheet_row(
                choice(TYPED_CLASSES),
                choice(labels),
                sheet_id,
                ticket_id=random_ticket_id(),
                human_confidence=choice(["low", " LOW", "high", None]),
                reviewer_type=choice(reviewer_types),
                reasoning=choice(TEXTS[:-1]),
                correct=choice(["", "Yes", None]),
            )
            for sheet_id, row_count, labels, reviewer_types in (
                (
                    1,
                    90,
                    TYPED_CLASSES,
                    ["independent", "Author ", "ai_assistant", "", None],
                ),
                (2, 40, CLASSES, ["independent", " Independent"]),
                (3, 32, CLASSES, ["ai_assistant"]),
                (4, 5, ["", " ", None], [None]),
                (5, 5, ["maybe"], ["author"]),
            )
            for _ in range(row_count)
        ],
        "sample_labels": [
            {
                "ticket_id": random_ticket_id(),
                "sample_name": choice(["dev", "dev", "holdout", "other"]),
                "sample_group": choice(["exc_likely", "excess", "random_coded", None]),
                "predicted_class": choice([*CLASSES, None]),
                "reviewer_exception_class": choice(TYPED_CLASSES),
                "predicted_topic": choice(TOPICS),
                "reviewer_topic": choice(TOPICS),
            }
            for _ in range(150)
        ],
        "landed_files": landed_files,
        "file_manifest": manifest,
    }
