"""Default classification rules for use without a ``text_rules`` table, enabled by ``Policy.starter_rules``.

The patterns cover common agent abbreviations: rfnd (refund), rplc (replacement), pkp (pickup), txn (transaction)
and rcvd (received). Short keywords match whole words only, to avoid false positives such as "dent" in "incident".
"""

from refundry.plans.classification import (
    BOTH_STATED,
    DECLINED,
    MENTIONED,
    Rule,
    Rulebook,
)

_REFUND = "(refund|rfnd)"
_REPLACEMENT = "(replacement|rplc)"
_PICKUP = "(pick.?up|pkp)"


def _whole_word_pattern(words: str) -> str:
    return f"(^|[^a-z0-9])({words})([^a-z0-9]|$)"


def _rule(label: str, patterns: list[str], *codes: str) -> Rule:
    return Rule(label, "|".join(patterns), codes)


STARTER_RULEBOOK = Rulebook(
    name="starter-rules",
    topics=(
        _rule(
            "dup_payment",
            [
                "(charged|billed|paid|debited) (twice|again|two times)",
                "(duplicate|double|second) (charge|debit|payment|transaction|txn)",
                "(money|amount|payment) (was |got )?(debited|deducted)",
                "payment (has )?failed",
                "bank reference",
                "gateway",
                _whole_word_pattern("utr"),
            ],
            "DUP-PAYMENT",
        ),
        _rule(
            "cancel",
            [
                "cancel",
                "(do not|don.?t) (ship|dispatch|send)",
                "(by (mistake|accident)|in error)",
            ],
            "CANCEL",
        ),
        _rule(
            "price_adj",
            [
                "coupon",
                "voucher",
                "discount",
                "promo",
                "price (drop|fell|match)",
                "(cart|invoice).{0,20}differ",
            ],
            "PRICE-ADJ",
        ),
        _rule(
            "return_qc",
            [
                f"{_PICKUP}.{{0,12}}(missed|pending|reschedul)",
                f"(missed|rescheduled) (the )?{_PICKUP}",
                "return (was )?(received|rcvd|accepted)",
                f"{_REFUND}.{{0,10}} (late|delayed|pending|uncredited|not (credited|received|rcvd))",
                _whole_word_pattern("qc"),
            ],
            "RETURN-QC-OK",
        ),
        _rule(
            "damaged_wrong",
            [
                "damage",
                "crack",
                "crush",
                "(wrong|incorrect|different) (item|product|model|colou?r)",
                "dead on arrival",
                _whole_word_pattern("dent|dents|dented|doa"),
            ],
            "DOA-REPL",
            "LOST-TRANSIT",
        ),
        _rule(
            "lost_transit",
            [
                "undelivered",
                "(not|never) (yet )?(delivered|arrived|received|rcvd)",
                "courier",
                "waybill",
                "return(ed)? to origin",
                "(parcel|package).{0,8}(lost|missing)|(lost|missing) (parcel|package|in transit)",
                _whole_word_pattern("awb|rto"),
            ],
            "LOST-TRANSIT",
        ),
        _rule(
            "warranty",
            ["warranty", "repair", _whole_word_pattern("rma|wty")],
            "DOA-REPL",
            "WTY-BUYBACK",
        ),
        _rule("goodwill", ["good.?will", "gesture", "courtesy"], "GW-OTHER"),
    ),
    signals=(
        _rule(
            DECLINED,
            [
                f"{_REPLACEMENT}.{{0,15}}(declined|refused|rejected|offered|not (applicable|possible))",
                f"(offered|declined|refused) (a |the )?{_REPLACEMENT}",
                f"(chose|preferred|opted for) (a |the )?{_REFUND}",
                f"{_REFUND} (only|alone|instead)",
            ],
        ),
        _rule(
            BOTH_STATED,
            [
                _whole_word_pattern("both"),
                f"{_REFUND} ?([+&]|and|plus) ?(a )?{_REPLACEMENT}",
                "also (sent|sending|shipped|dispatched)",
                "(new|fresh|spare) (unit|pair|piece|set).{0,15}(also|as well|sent|shipped|dispatched)",
            ],
        ),
        _rule(MENTIONED, [_REPLACEMENT, "new (unit|one)", "re-?ship"]),
    ),
)
