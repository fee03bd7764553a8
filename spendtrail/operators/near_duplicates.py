"""Detect likely duplicate invoices, even when their amounts, dates or vendor numbers differ.

Two invoices form a candidate pair under any of three rules:

- **Same item.** They reference the same order item and are at most 2% and 30 days apart.
- **Same family.** They come from one vendor family, under any of its vendor numbers, and are at
  most 0.5% and 3 days apart.
- **Same amount.** They come from one vendor family, have equal amounts and are at most 30 days
  apart.

Percentages are relative to the smaller amount. Each rule only compares invoices with the same
blocking key (the ``pile`` column), which is the item or the vendor family. Exact duplicates on
blocking key, date and amount are first collapsed into the earliest invoice, which is paired with
each of its duplicates and represents them in all other comparisons. Every pair of representatives
that meets the rule is returned.
"""

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.codes import REVERSED, has_status
from spendtrail.functions.numbers import as_column, decimal_literal, percent, ratio
from spendtrail.operators.documents import INVOICE_KEY, ITEM_KEY
from spendtrail.operators.master_data import resolve_vendor_families
from spendtrail.primitives.frames import run_concurrently, union_by_name
from spendtrail.primitives.keyed import (
    get_first_per_key,
    null_safe_join,
    hint_shuffle_join,
    skew_join,
)
from spendtrail.primitives.ordered import with_running_totals
from spendtrail.settings import Number
from spendtrail.sources.tables import Tables
from spendtrail.storage import materialize

# Maximum contribution of each feature to a pair's similarity score. The weights sum to 1.
_SCORE_WEIGHTS = {
    "same_items": 0.45,
    "amount_closeness": 0.3,
    "date_closeness": 0.15,
    "same_firm": 0.1,
}
_OUTPUT_COLUMNS = [*INVOICE_KEY, "lifnr", "bldat", "dmbtr"]


@dataclass(frozen=True)
class MatchTolerance:
    """Maximum difference between two invoices, in days and as a fraction of the smaller amount.

    A ``fraction`` of 0 requires equal amounts.
    """

    days: int
    fraction: Number

    def cell(self, invoice: Column, offset: int = 0) -> tuple[Column, Column]:
        """Return an invoice's date and amount buckets, each as wide as the two-sided tolerance.

        An ``offset`` of -1 or 1 gives the lowest or highest buckets that can contain a match.
        """
        date_bucket = F.floor(
            (F.unix_date(invoice["bldat"]) + offset * self.days) / (2 * self.days + 1)
        )
        if not self.fraction:
            return date_bucket, (invoice["dmbtr"] * 100).cast("long")
        log_radius = 1.001 * math.log1p(self.fraction)
        return date_bucket, F.floor(
            (F.log(F.abs(invoice["dmbtr"])) + offset * log_radius) / (2 * log_radius)
        )

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two invoices are within this tolerance, using exact arithmetic."""
        max_diff = decimal_literal(self.fraction) * F.least(
            F.abs(left["dmbtr"]), F.abs(right["dmbtr"])
        )
        within_days = F.abs(F.datediff(left["bldat"], right["bldat"])) <= self.days
        return within_days & (F.abs(left["dmbtr"] - right["dmbtr"]) <= max_diff)


SAME_ITEM_TOLERANCE = MatchTolerance(days=30, fraction=Decimal("0.02"))
SAME_FAMILY_TOLERANCE = MatchTolerance(days=3, fraction=Decimal("0.005"))
SAME_AMOUNT_TOLERANCE = MatchTolerance(days=30, fraction=0)
# Manually entered invoices deviate more from their originals.
MANUAL_ENTRY_TOLERANCE = MatchTolerance(days=60, fraction=Decimal("0.05"))
# Successively wider windows for the best-match search. They affect its cost, never its result.
_EXPANDING_SEARCH_WINDOWS = [
    MatchTolerance(days=0, fraction=Decimal("0.001")),
    MatchTolerance(days=3, fraction=Decimal("0.014")),
]
_ROUNDING_MARGIN = 1e-9


def _meetings(
    originals: DataFrame,
    suspects: DataFrame,
    closeness: MatchTolerance,
    look_ahead: bool = True,
) -> DataFrame:
    """Range-join ``(pile, original)`` and ``(pile, suspect)`` rows using date and amount buckets.

    Returns the pairs within tolerance where ``original < suspect``. Each suspect probes only the
    buckets that overlap its tolerance range, and later date buckets only if ``look_ahead`` is set.
    """
    bucket_columns = ["period", "band"]
    suspect = F.col("suspect")
    bucketed_originals = originals.withColumns(
        dict(zip(bucket_columns, closeness.cell(F.col("original"))))
    )
    upper_bounds = (
        closeness.cell(suspect, int(look_ahead))[0],
        closeness.cell(suspect, 1)[1],
    )
    probes = suspects
    for name, low, high in zip(
        bucket_columns, closeness.cell(suspect, -1), upper_bounds
    ):
        probes = probes.withColumn(name, F.explode(F.sequence(low, high)))
    candidates = skew_join(
        bucketed_originals, hint_shuffle_join(probes), ["band", "period", "pile"]
    )
    matches = candidates.select("original", "suspect").filter(
        closeness.holds(F.col("original"), suspect)
    )
    return matches.filter("original < suspect")


def _collapse_exact_duplicates(
    keyed_invoices: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate invoices on blocking key, date and amount, keeping the one that sorts first.

    Returns the ``(pile, original)`` representatives and the ``(original, suspect)`` pairs that
    link them to their duplicates.
    """
    dedup_key = ["dmbtr", "bldat", "pile"]
    eligible = keyed_invoices.filter("pile IS NOT NULL").select(
        "pile", "bill", "bill.bldat", "bill.dmbtr"
    )
    groups = eligible.groupBy(*dedup_key).agg(
        F.min("bill").alias("original"), F.count("*").alias("n")
    )
    representatives = materialize(groups.select("pile", "original", "n"))
    duplicated = representatives.filter("n > 1").select(
        "pile", "original", "original.bldat", "original.dmbtr"
    )
    pairs = skew_join(eligible, hint_shuffle_join(duplicated), dedup_key).selectExpr(
        "original", "bill AS suspect"
    )
    return representatives.drop("n"), pairs.filter("original < suspect")


def _find_neighbour_pairs(
    representatives: DataFrame, closeness: MatchTolerance
) -> DataFrame:
    suspects = representatives.selectExpr("pile", "original AS suspect")
    return _meetings(representatives, suspects, closeness, look_ahead=False)


def find_candidate_pairs(
    keyed_invoices: DataFrame, closeness: MatchTolerance
) -> DataFrame:
    """Find ``(original, suspect)`` pairs among ``(pile, bill)`` rows with the same ``pile``.

    ``bill`` is a struct with ``bldat`` as its first field and a non-zero ``dmbtr``. The invoice
    that sorts first in a pair is the original. Representatives are only compared across buckets
    that overlap their tolerance range.
    """
    representatives, exact_pairs = _collapse_exact_duplicates(keyed_invoices)
    return exact_pairs.union(_find_neighbour_pairs(representatives, closeness))


def _add_vendor_family_pairs(
    pairs: DataFrame,
    invoices: DataFrame,
    same_firm: MatchTolerance,
    same_amount: MatchTolerance,
) -> DataFrame:
    """Union ``pairs`` with the pairs from both vendor family rules, without duplicates.

    A high-volume family has far more pairs than invoices, so its pairs are never shuffled for
    deduplication. Instead, each source filters out the pairs that another source emits, based on
    the two invoices in the pair.
    """
    representatives, exact_pairs = _collapse_exact_duplicates(
        invoices.selectExpr("bill.family_id AS pile", "bill")
    )
    exact_pairs = materialize(exact_pairs.distinct())
    is_near_match, is_amount_match, is_exact_match = (
        rule.holds(F.col("original"), F.col("suspect"))
        for rule in (same_firm, same_amount, MatchTolerance(days=0, fraction=0))
    )
    input_pairs = pairs.distinct()
    for side in ("original", "suspect"):
        collapsed = exact_pairs.selectExpr(
            f"suspect AS {side}", f"true AS {side}_is_folded"
        )
        input_pairs = input_pairs.join(hint_shuffle_join(collapsed), side, "left")
    is_already_emitted = F.expr(
        "(original.family_id = suspect.family_id) IS TRUE AND original_is_folded IS NULL"
    ) & F.when(F.col("suspect_is_folded"), is_exact_match).otherwise(
        is_near_match | is_amount_match
    )
    return (
        exact_pairs.union(_find_neighbour_pairs(representatives, same_firm))
        .union(
            _find_neighbour_pairs(representatives, same_amount).filter(~is_near_match)
        )
        .union(input_pairs.filter(~is_already_emitted).select("original", "suspect"))
    )


def _with_vendor_family(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Keep invoices with a date and a non-zero amount, and add their vendor's ``family_id``."""
    comparable = invoices.filter("bldat IS NOT NULL AND dmbtr <> 0")
    enriched = skew_join(
        comparable,
        hint_shuffle_join(resolve_vendor_families(vendors)),
        ["lifnr"],
        "left",
    )
    return enriched.withColumn("family_id", F.coalesce("family_id", "lifnr"))


def _comparison_columns() -> list[Column]:
    amount_diff = F.expr("abs(suspect.dmbtr - original.dmbtr)")
    larger_amount = F.expr("greatest(abs(suspect.dmbtr), abs(original.dmbtr))")
    return [
        F.expr("datediff(suspect.bldat, original.bldat) AS days_apart"),
        percent(amount_diff, larger_amount).alias("amount_gap_pct"),
        F.expr("(suspect.family_id = original.family_id) IS TRUE AS same_firm"),
    ]


def _similarity_score(
    same_items: Column | str,
    tolerance: Number,
    gap_pct: Column | str = "amount_gap_pct",
    days_apart: Column | str = "days_apart",
    same_firm: Column | str = "same_firm",
) -> Column:
    normalised_gap = F.least(ratio(gap_pct, decimal_literal(tolerance) * 100), F.lit(1))
    features = {
        "same_items": as_column(same_items).cast("int"),
        "amount_closeness": 1 - normalised_gap,
        "date_closeness": 1 / F.sqrt(1 + F.abs(days_apart)),
        "same_firm": as_column(same_firm).cast("int"),
    }
    return sum(features[name] * weight for name, weight in _SCORE_WEIGHTS.items())


def _score_bound_outside_window(
    window: MatchTolerance, shares_item: bool, tolerance: Number
) -> Column:
    """Return a strict upper bound on the score of pairs outside ``window`` by date or amount."""
    gap_pct = float(100 * window.fraction / (1 + window.fraction))
    boundary_scores = (
        _similarity_score(
            F.lit(shares_item), tolerance, F.lit(gap), F.lit(days), F.lit(True)
        )
        for gap, days in [(gap_pct, 0), (0.0, window.days + 1)]
    )
    return F.greatest(*boundary_scores) + _ROUNDING_MARGIN


def _get_best_match_per_invoice(matches: DataFrame) -> DataFrame:
    sort_order = [
        F.desc("score"),
        "original_park_no",
        "original_belnr",
        "original_gjahr",
    ]
    return get_first_per_key(matches, ["park_no"], sort_order)


def _find_parked_matches(
    keyed_invoices: DataFrame,
    closeness: MatchTolerance,
    shares_item: bool,
    tolerance: Number,
) -> DataFrame:
    """Return a few scored matches per parked invoice in ``(pile, bill)`` rows, including its best.

    Invoices with the same blocking key, vendor family, date and amount score equally, so the one
    that sorts first represents them all. The search starts with a narrow window and widens only
    for invoices that could still have a better match outside it, so it ends sooner where a
    blocking key has many invoices.
    """
    eligible = keyed_invoices.filter("pile IS NOT NULL")
    grouped = eligible.groupBy("pile", "bill.family_id", "bill.bldat", "bill.dmbtr")
    originals = materialize(
        grouped.agg(F.min("bill").alias("original")).select("pile", "original")
    )
    suspects = eligible.filter("bill.park_no IS NOT NULL").selectExpr(
        "bill.park_no", "pile", "bill AS suspect"
    )

    def find_best_matches(window: MatchTolerance, unresolved: DataFrame) -> DataFrame:
        pairs = _meetings(originals, unresolved, window).select(
            *(
                F.col(f"suspect.{name}")
                for name in ("park_no", "lifnr", "bldat", "dmbtr")
            ),
            *(
                F.col(f"original.{name}").alias(f"original_{name}")
                for name in ["park_no", *_OUTPUT_COLUMNS]
            ),
            F.lit(shares_item).alias("shares_item"),
            *_comparison_columns(),
        )
        return _get_best_match_per_invoice(
            pairs.withColumn("score", _similarity_score("shares_item", tolerance))
        )

    matches = []
    for step in _EXPANDING_SEARCH_WINDOWS:
        window = MatchTolerance(
            min(step.days, closeness.days), min(step.fraction, closeness.fraction)
        )
        matches.append(materialize(find_best_matches(window, suspects)))
        resolved = matches[-1].filter(
            F.col("score") > _score_bound_outside_window(window, shares_item, tolerance)
        )
        suspects = suspects.join(
            hint_shuffle_join(resolved.select("park_no")), "park_no", "left_anti"
        )
    return union_by_name([*matches, find_best_matches(closeness, suspects)])


def find_near_duplicate_invoices(
    tables: Tables,
    same_item: MatchTolerance = SAME_ITEM_TOLERANCE,
    same_firm: MatchTolerance = SAME_FAMILY_TOLERANCE,
    same_amount: MatchTolerance = SAME_AMOUNT_TOLERANCE,
) -> DataFrame:
    """Find near-duplicate pairs of non-reversed invoices, ranked by similarity score (0 to 1).

    Items only match if their invoiced quantities are equal, which distinguishes a duplicate from
    the invoice for the next partial delivery. ``same_items`` is true if all lines match this way.
    """
    lines = tables["rseg"].filter("ebeln IS NOT NULL")
    items_hash = F.expr(
        "sum(CAST(xxhash64(ebeln, ebelp, menge) AS decimal(19,0))) AS items"
    )
    invoices = materialize(
        _with_vendor_family(
            tables["rbkp"].filter(~has_status(REVERSED)), tables["lfa1"]
        )
        .join(
            hint_shuffle_join(lines.groupBy(*INVOICE_KEY).agg(items_hash)),
            INVOICE_KEY,
            "left",
        )
        .selectExpr(
            "struct(bldat, belnr, gjahr, lifnr, dmbtr, family_id, items) AS bill"
        )
    )
    blocking_key = [*ITEM_KEY, "menge"]
    duplicate_keys = (
        lines.groupBy(*blocking_key).count().filter("count > 1").select(*blocking_key)
    )
    candidate_lines = null_safe_join(
        lines, hint_shuffle_join(duplicate_keys), blocking_key, "left_semi"
    ).join(
        hint_shuffle_join(invoices.select("bill.belnr", "bill.gjahr", "bill")),
        INVOICE_KEY,
    )
    by_item = materialize(
        candidate_lines.select(F.struct(*blocking_key).alias("pile"), "bill")
    )
    pairs = _add_vendor_family_pairs(
        find_candidate_pairs(by_item, same_item), invoices, same_firm, same_amount
    )
    scored = pairs.select(
        *(F.col(f"suspect.{name}") for name in _OUTPUT_COLUMNS),
        *(
            F.col(f"original.{name}").alias(f"original_{name}")
            for name in _OUTPUT_COLUMNS
        ),
        F.expr("(suspect.items = original.items) IS TRUE AS same_items"),
        *_comparison_columns(),
    ).withColumn("score", _similarity_score("same_items", same_item.fraction))
    sort_order = [-F.col("score"), *INVOICE_KEY, "original_belnr", "original_gjahr"]
    return with_running_totals(scored, [], sort_order, {"pair_rank": F.lit(1)})


def find_parked_duplicates(
    tables: Tables,
    same_item: MatchTolerance = MANUAL_ENTRY_TOLERANCE,
    same_firm: MatchTolerance = MANUAL_ENTRY_TOLERANCE,
) -> DataFrame:
    """Find parked invoices that may duplicate a booked or earlier parked one, with the best match.

    Parked invoices have no quantities, so any shared order item counts. Their items may be missing
    or incomplete, so their vendor family is searched with the same default tolerance: 60 days and
    5%. High-volume families often produce weak matches by chance, which ``shares_item`` and
    ``score`` reveal. The match is identified by ``original_park_no`` if it is also parked, and
    otherwise by its invoice number and year.
    """
    booked = tables["rbkp"].filter(~has_status(REVERSED))
    parked = tables["parked_invoices"]
    invoices = materialize(
        _with_vendor_family(union_by_name([booked, parked]), tables["lfa1"]).selectExpr(
            "struct(park_no, belnr, gjahr, lifnr, bldat, dmbtr, family_id) AS bill",
            "items",
        )
    )
    parked_lines = invoices.select("bill", F.inline("items")).dropna(subset=ITEM_KEY)
    parked_item_keys = hint_shuffle_join(parked_lines.select(*ITEM_KEY).distinct())
    booked_lines = skew_join(
        tables["rseg"], parked_item_keys, ITEM_KEY, "left_semi"
    ).join(
        hint_shuffle_join(invoices.select("bill.belnr", "bill.gjahr", "bill")),
        INVOICE_KEY,
    )
    candidate_lines = union_by_name([booked_lines, parked_lines])
    by_item = materialize(
        candidate_lines.select(F.struct(*ITEM_KEY).alias("pile"), "bill")
    )
    by_family = invoices.selectExpr("bill.family_id AS pile", "bill")
    matches = run_concurrently(
        invoices.sparkSession,
        lambda search_args: _find_parked_matches(
            *search_args, tolerance=same_item.fraction
        ),
        [(by_item, same_item, True), (by_family, same_firm, False)],
    )
    return _get_best_match_per_invoice(union_by_name(matches))
