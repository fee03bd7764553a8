"""Spark SQL definitions of the document fact and its KPIs, since catalog views require SQL text.

The queries return the same rows as ``operators.document_fact`` and ``operators.document_kpis``.
``{schema}`` is a placeholder for the schema that contains the tables and views.
"""

from spendtrail.functions import codes
from spendtrail.functions.numbers import MONEY, MONEY_TOTAL
from spendtrail.settings import Thresholds


def _rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return the SQL equivalent of ``numbers.rounded_ratio``."""
    factor = 10 ** (scale + 1)
    scaled = f"CAST({numerator} AS decimal(29,5)) * {factor}"
    divisor = f"CAST({denominator} AS decimal(26,5))"
    truncated = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor})"
    return f"round({truncated} / {factor}, {scale})"


def _rate_sql(flag_col: str, count_col: str) -> str:
    return f"double({_rounded_ratio_sql(f'100 * count_if({flag_col})', f'count({count_col})', 1)})"


def _mean_days_sql(days_col: str) -> str:
    return f"double({_rounded_ratio_sql(f'sum({days_col})', f'count({days_col})', 1)})"


_SPEND_COLUMNS_SQL = f"""CAST(sum(po_value) AS {MONEY_TOTAL}) AS total_spend,
    CAST({_rounded_ratio_sql("sum(po_value)", "count(po_value)", 2)} AS {MONEY}) AS avg_po_value"""

# The joins mirror those in `document_fact`, so a skewed order key can be split across tasks.
_DOCUMENT_FACT_SQL = f"""
WITH orders AS (
    SELECT header.*, requested.ebeln IS NOT NULL AS is_requested
    FROM {{schema}}.ekko header
    LEFT JOIN (SELECT DISTINCT ebeln FROM {{schema}}.eban) requested
        ON requested.ebeln = header.ebeln
    WHERE loekz IS DISTINCT FROM '{codes.FLAG_SET}'
), requisitions AS (
    SELECT ebeln, banfn, badat, true AS is_requested FROM {{schema}}.eban
    UNION ALL SELECT ebeln, NULL, NULL, false FROM {{schema}}.ekko
), receipts AS (
    SELECT *, row_number() OVER (
        PARTITION BY ebeln ORDER BY budat NULLS LAST, mblnr, mjahr, zeile) AS place
    FROM {{schema}}.mseg WHERE bwart = '{codes.GOODS_RECEIPT}'
), invoices AS (
    SELECT ebeln, header.*, row_number() OVER (
        PARTITION BY ebeln ORDER BY budat NULLS LAST, belnr, gjahr) AS place
    FROM {{schema}}.rbkp header JOIN {{schema}}.rseg USING (belnr, gjahr)
)
SELECT o.ebeln AS po_number, o.bukrs AS company_code, o.lifnr AS vendor_number,
    name1 AS vendor_name, bedat AS po_date, ekorg AS purch_org, ekgrp AS purch_group,
    item.ebelp AS po_item, item.matnr AS material_number, txz01 AS material_description,
    mtart AS material_type, item.matkl AS material_group, item.werks AS plant,
    item.menge AS po_quantity, item.meins AS uom, netpr AS unit_price, netwr AS po_value,
    eindt AS planned_delivery_date,
    banfn AS pr_number, badat AS pr_date, datediff(bedat, badat) AS pr_to_po_days,
    mblnr AS gr_document, r.budat AS gr_posting_date, r.menge AS gr_quantity, r.dmbtr AS gr_amount,
    datediff(r.budat, eindt) AS delivery_delay_days, (r.budat <= eindt) IS TRUE AS on_time_delivery,
    belnr AS invoice_number, bldat AS invoice_date, i.dmbtr AS invoice_amount,
    rbstat AS invoice_status, datediff(i.budat, r.budat) AS gr_to_invoice_days,
    rbstat <=> '{codes.BLOCKED}' AS invoice_blocked,
    (netwr <> 0 AND abs(i.dmbtr - netwr) * IF(netwr < 0, -1, 1)
        <= {Thresholds.price_tolerance} * abs(netwr)) IS TRUE AS price_matched,
    CASE
        WHEN mblnr IS NULL THEN '{codes.AWAITING_RECEIPT}'
        WHEN belnr IS NULL THEN '{codes.AWAITING_INVOICE}'
        WHEN rbstat = '{codes.BLOCKED}' THEN '{codes.INVOICE_BLOCKED}'
        ELSE '{codes.COMPLETE}'
    END AS lifecycle_status
FROM orders o
LEFT JOIN {{schema}}.lfa1 vendor ON vendor.lifnr = o.lifnr
LEFT JOIN receipts r ON r.ebeln = o.ebeln AND r.place = 1
LEFT JOIN invoices i ON i.ebeln = o.ebeln AND i.place = 1
JOIN requisitions q ON q.ebeln = o.ebeln AND q.is_requested = o.is_requested
JOIN {{schema}}.ekpo item ON item.ebeln = o.ebeln AND hash(item.ebeln) = hash(o.ebeln)
LEFT JOIN {{schema}}.mara material ON material.matnr = item.matnr
"""

_VENDOR_KPIS_SQL = f"""
SELECT vendor_number, vendor_name, count(DISTINCT po_number) AS total_pos, {_SPEND_COLUMNS_SQL},
    {_rate_sql("on_time_delivery", "*")} AS on_time_delivery_pct,
    {_mean_days_sql("delivery_delay_days")} AS avg_delay_days,
    {_rate_sql("price_matched", "invoice_number")} AS invoice_match_pct,
    {_rate_sql("invoice_blocked", "invoice_number")} AS blocked_invoice_pct,
    {_mean_days_sql("pr_to_po_days")} AS avg_pr_to_po_days,
    {_mean_days_sql("gr_to_invoice_days")} AS avg_gr_to_inv_days
FROM {{schema}}.document_fact GROUP BY vendor_number, vendor_name
ORDER BY total_spend DESC, vendor_number
"""

_MONTHLY_KPIS_SQL = f"""
SELECT substring(string(po_date), 1, 7) AS year_month, count(DISTINCT po_number) AS po_count,
    {_SPEND_COLUMNS_SQL}, count(DISTINCT vendor_number) AS unique_vendors,
    {_mean_days_sql("pr_to_po_days")} AS avg_pr_to_po_days,
    {_rate_sql("on_time_delivery", "gr_posting_date")} AS on_time_delivery_pct,
    {_rate_sql("price_matched", "invoice_number")} AS invoice_match_pct,
    count_if(lifecycle_status = '{codes.COMPLETE}') AS completed_cycles,
    count_if(lifecycle_status = '{codes.AWAITING_RECEIPT}') AS open_pos,
    count_if(lifecycle_status = '{codes.INVOICE_BLOCKED}') AS blocked_invoices
FROM {{schema}}.document_fact GROUP BY ALL ORDER BY year_month NULLS LAST
"""

# Material groups and types have low cardinality, so the unpartitioned window processes few rows
# regardless of the size of the fact table.
_CATEGORY_SPEND_SQL = f"""
SELECT *, double({_rounded_ratio_sql("100 * total_spend", "sum(total_spend) OVER ()", 2)}) AS spend_pct
FROM (
    SELECT material_group, material_type, count(DISTINCT po_number) AS po_count,
        count(DISTINCT material_number) AS unique_materials,
        count(DISTINCT vendor_number) AS unique_vendors, {_SPEND_COLUMNS_SQL}
    FROM {{schema}}.document_fact GROUP BY material_group, material_type
)
ORDER BY total_spend DESC, material_group, material_type
"""

VIEW_STATEMENTS = {
    "document_fact": _DOCUMENT_FACT_SQL,
    "vendor_kpis": _VENDOR_KPIS_SQL,
    "monthly_kpis": _MONTHLY_KPIS_SQL,
    "category_spend": _CATEGORY_SPEND_SQL,
}
