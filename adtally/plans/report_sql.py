"""Independent SQL (DuckDB dialect) for the reports, written directly from their definitions.

Reports over the ledger start from :func:`adtally.plans.ledger_sql.backfill_ctes`,
the literal SQL form of the whole-span backfill.
"""

from __future__ import annotations

import datetime as dt

from adtally.plans.ledger_sql import (
    GRAIN_SQL,
    RUN_DATE,
    SPAN,
    _d,
    _dates_where,
    backfill_ctes,
    graded_events,
    partner_ctes,
    restatement_sql,
    rollup_cte,
)

UTC_DATE = "CAST(timezone('UTC', timestamp) AS DATE)"


def over_ledger(select: str) -> str:
    return "WITH " + backfill_ctes("", *SPAN) + "\n" + select


DAILY_REVENUE_BY_PROPERTY_SQL = over_ledger(
    """SELECT date, organization_id, event, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count,
       CAST(count(*) AS BIGINT) AS ledger_rows
FROM ledger GROUP BY ALL"""
)

NETWORK_REVENUE_SHARE_SQL = over_ledger(
    """, per AS (SELECT date, network, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count FROM ledger GROUP BY ALL)
SELECT date, network, revenue, event_count,
       CASE WHEN sum(revenue) OVER (PARTITION BY date) = 0 THEN NULL ELSE revenue / sum(revenue) OVER (PARTITION BY date) END AS share
FROM per"""
)

ADVERTISER_DAILY_REVENUE_SQL = over_ledger(
    """SELECT date, advertiser, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count,
       CAST(count(DISTINCT line_item) AS BIGINT) AS line_items
FROM ledger GROUP BY ALL"""
)

TOP_LINE_ITEMS_DAILY_SQL = over_ledger(
    """, per AS (
    SELECT date, line_item, max(advertiser) AS advertiser, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count
    FROM ledger WHERE line_item IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY revenue DESC, line_item COLLATE "C" ASC) AS INTEGER) AS rank FROM per
)
SELECT date, rank, line_item, advertiser, revenue, event_count FROM ranked WHERE rank <= 10"""
)

DOMAIN_DAILY_REVENUE_SQL = over_ledger(
    """SELECT date, domain, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count,
       CAST(count(DISTINCT organization_id) AS BIGINT) AS organizations
FROM ledger WHERE rounded_hour IS NOT NULL GROUP BY ALL"""
)

COUNTRY_REVENUE_DAILY_SQL = over_ledger(
    """SELECT date, country, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count,
       coalesce(sum(revenue) FILTER (WHERE event NOT IN ('ssp_external', 'syndication')), 0) AS event_revenue,
       sum(revenue) - coalesce(sum(revenue) FILTER (WHERE event NOT IN ('ssp_external', 'syndication')), 0) AS report_revenue
FROM ledger GROUP BY ALL"""
)

REVENUE_ROLLUP_GROUPING_SETS_SQL = over_ledger(
    """SELECT CAST(3 - (grouping(date) + grouping(organization_id) + grouping(network)) AS INTEGER) AS level,
       date, organization_id, network, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count
FROM ledger GROUP BY GROUPING SETS ((date, organization_id, network), (date, organization_id), (date), ())"""
)

LEDGER_ROW_COUNT_SQL = over_ledger(
    """SELECT event, CAST(count(*) AS BIGINT) AS row_count FROM ledger GROUP BY event
UNION ALL SELECT NULL, CAST(count(*) AS BIGINT) FROM ledger"""
)

LEDGER_DAILY_ROLLUP_SQL = over_ledger(
    """SELECT date, event, organization_id, adunit, media_type, network, domain, line_item, advertiser, ad_deal_type,
       demand_owner, country, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count
FROM ledger GROUP BY ALL"""
)

LEDGER_QUALITY_CHECKS_SQL = over_ledger(
    f""", rep AS (SELECT {GRAIN_SQL}, count(*) AS n FROM ledger GROUP BY ALL HAVING count(*) > 1)
SELECT 'null_required' AS "check", CAST(count(*) FILTER (WHERE date IS NULL OR event IS NULL OR organization_id IS NULL OR revenue IS NULL OR event_count IS NULL) AS BIGINT) AS failed_rows FROM ledger
UNION ALL SELECT 'negative_revenue', CAST(count(*) FILTER (WHERE revenue < 0) AS BIGINT) FROM ledger
UNION ALL SELECT 'nonpositive_count', CAST(count(*) FILTER (WHERE event_count <= 0) AS BIGINT) FROM ledger
UNION ALL SELECT 'hour_out_of_range', CAST(count(*) FILTER (WHERE rounded_hour IS NOT NULL AND rounded_hour NOT BETWEEN 0 AND 23) AS BIGINT) FROM ledger
UNION ALL SELECT 'daily_with_hour', CAST(count(*) FILTER (WHERE event IN ('ssp_external', 'syndication') AND rounded_hour IS NOT NULL) AS BIGINT) FROM ledger
UNION ALL SELECT 'hourly_without_hour', CAST(count(*) FILTER (WHERE event NOT IN ('ssp_external', 'syndication') AND rounded_hour IS NULL) AS BIGINT) FROM ledger
UNION ALL SELECT 'repeated_grain', CAST(coalesce(sum(n), 0) AS BIGINT) FROM rep"""
)

GRAIN_MERGE_CONFLICTS_SQL = over_ledger(
    f""", exact AS (SELECT {GRAIN_SQL}, sum(revenue) AS revenue, sum(event_count) AS event_count FROM ledger WHERE rounded_hour IS NOT NULL GROUP BY ALL)
SELECT date, rounded_hour, event, organization_id, coalesce(adunit, '') AS adunit, coalesce(media_type, '') AS media_type,
       coalesce(network, '') AS network, coalesce(domain, '') AS domain, coalesce(line_item, '') AS line_item,
       coalesce(advertiser, '') AS advertiser, coalesce(ad_deal_type, '') AS ad_deal_type,
       coalesce(demand_owner, '') AS demand_owner, coalesce(country, '') AS country,
       CAST(count(*) AS BIGINT) AS variants, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count
FROM exact GROUP BY ALL HAVING count(*) > 1"""
)

HOURLY_REVENUE_SERIES_SQL = over_ledger(
    f""", props AS (SELECT DISTINCT organization_id FROM ad_events),
hours AS (SELECT unnest(generate_series(TIMESTAMP '{SPAN[0]} 00:00:00', TIMESTAMP '{SPAN[1]} 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
per AS (
    SELECT organization_id, CAST(date AS TIMESTAMP) + rounded_hour * INTERVAL 1 HOUR AS hour_start,
           sum(revenue) AS revenue, sum(event_count) AS event_count
    FROM ledger WHERE rounded_hour IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT p.organization_id, h.hour_start, coalesce(per.revenue, 0) AS revenue, CAST(coalesce(per.event_count, 0) AS BIGINT) AS event_count
    FROM props p, hours h LEFT JOIN per ON per.organization_id = p.organization_id AND per.hour_start = h.hour_start
)
SELECT organization_id, hour_start, revenue, event_count,
       sum(revenue) OVER (PARTITION BY organization_id ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM series"""
)

LEDGER_CONTROL_TOTALS_SQL = over_ledger(
    f""", led AS (
    SELECT date, CASE WHEN rounded_hour IS NOT NULL THEN 'events' ELSE event END AS stream,
           sum(event_count) AS ledger_count, sum(revenue) AS ledger_revenue
    FROM ledger WHERE date BETWEEN {_d(SPAN[0])} AND {_d(SPAN[1])} GROUP BY ALL
),
src AS (
    SELECT {UTC_DATE} AS date, 'events' AS stream, count(*) AS source_count, CAST(NULL AS DOUBLE) AS source_revenue
    FROM ad_events WHERE {UTC_DATE} BETWEEN {_d(SPAN[0])} AND {_d(SPAN[1])} GROUP BY ALL
    UNION ALL
    SELECT report_date, 'ssp_external', sum(impressions), sum(revenue_usd) FROM ssp_report
    WHERE report_date BETWEEN {_d(SPAN[0])} AND {_d(SPAN[1])} AND site_type IN ('external', 'ext_player') AND publisher_id IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT transaction_date, 'syndication', sum(article_count), sum(total_revenue) FROM syndication_revenue
    WHERE transaction_date BETWEEN {_d(SPAN[0])} AND {_d(SPAN[1])} GROUP BY ALL
)
SELECT coalesce(led.date, src.date) AS date, coalesce(led.stream, src.stream) AS stream,
       CAST(coalesce(ledger_count, 0) AS BIGINT) AS ledger_count, CAST(coalesce(source_count, 0) AS BIGINT) AS source_count,
       coalesce(ledger_revenue, 0) AS ledger_revenue,
       CASE WHEN coalesce(led.stream, src.stream) = 'events' THEN NULL ELSE coalesce(source_revenue, 0) END AS source_revenue,
       CAST(coalesce(ledger_count, 0) - coalesce(source_count, 0) AS BIGINT) AS count_gap
FROM led FULL OUTER JOIN src ON led.date = src.date AND led.stream = src.stream
WHERE coalesce(led.stream, src.stream) IN ('events', 'ssp_external', 'syndication')"""
)


def _restatement_diff_sql(run_date: dt.date = RUN_DATE) -> str:
    after = restatement_sql(run_date)
    # Reuse the restatement's CTEs: "before" is one of them; its final SELECT becomes "after".
    head, tail = after.rsplit("\nSELECT * FROM before\n", 1)
    after_select = "SELECT * FROM before\n" + tail
    return (
        head
        + f""",
after_ledger AS ({after_select}),
b AS (SELECT {GRAIN_SQL}, sum(revenue) AS revenue, sum(event_count) AS event_count FROM before GROUP BY ALL),
a AS (SELECT {GRAIN_SQL}, sum(revenue) AS revenue, sum(event_count) AS event_count FROM after_ledger GROUP BY ALL),
j AS (
    SELECT {', '.join(f'coalesce(b.{c}, a.{c}) AS {c}' for c in GRAIN_SQL.split(', '))},
           b.revenue AS revenue_before, a.revenue AS revenue_after,
           CAST(b.event_count AS BIGINT) AS event_count_before, CAST(a.event_count AS BIGINT) AS event_count_after,
           b.date IS NOT NULL AS in_b, a.date IS NOT NULL AS in_a
    FROM b FULL OUTER JOIN a ON {' AND '.join(f'b.{c} IS NOT DISTINCT FROM a.{c}' for c in GRAIN_SQL.split(', '))}
)
SELECT {GRAIN_SQL},
       CASE WHEN NOT in_b THEN 'added' WHEN NOT in_a THEN 'removed' ELSE 'revised' END AS change,
       revenue_before, revenue_after, event_count_before, event_count_after
FROM j
WHERE NOT in_b OR NOT in_a
   OR abs(revenue_before - revenue_after) > 1e-9 * greatest(abs(revenue_before), abs(revenue_after))
   OR event_count_before <> event_count_after"""
    )


RESTATEMENT_DIFF_SQL = _restatement_diff_sql()


def _span_hourly_sql(body: str, extra_ctes: list[str]) -> str:
    start, end = SPAN
    return (
        "WITH "
        + ",\n".join([graded_events("graded", _dates_where(start, end)), rollup_cte("hourly", "graded")] + extra_ctes)
        + "\n"
        + body
    )


UNRECONCILED_ROWS_SQL = _span_hourly_sql(
    f"""SELECT h.*, 'gam_no_actual' AS reason FROM hourly h
JOIN gam_flags f ON {' AND '.join(f'h.{c} IS NOT DISTINCT FROM f.{c}' for c in GRAIN_SQL.split(', '))}
WHERE NOT f.paired
UNION ALL
SELECT h.*, 'partner_no_report' FROM hourly h
WHERE h.event = 'served' AND h.network IS NOT NULL AND h.network NOT IN ('GAM', 'HouseSSP')
  AND NOT EXISTS (
      SELECT 1 FROM partner_corr c
      WHERE h.date = c.date AND h.rounded_hour = c.rounded_hour AND h.event = c.event AND h.organization_id = c.organization_id
        AND {' AND '.join(f"coalesce(h.{c}, '') = coalesce(c.{c}, '')" for c in GRAIN_SQL.split(', ')[4:])})""",
    [
        f"""actuals AS (
    SELECT lower(session_id) AS sk, line_item_id AS lk FROM gam_data_transfer
    WHERE {UTC_DATE} BETWEEN {_d(SPAN[0])} AND {_d(SPAN[1])} AND session_id IS NOT NULL AND line_item_id IS NOT NULL
),
gam_flags AS (
    SELECT {', '.join('g.' + c for c in GRAIN_SQL.split(', '))},
           bool_or(EXISTS (SELECT 1 FROM actuals a WHERE a.sk = lower(g.sessionid) AND a.lk = g.line_item)) AS paired
    FROM graded g WHERE g.network = 'GAM' GROUP BY ALL
)""",
        partner_ctes("partner_", "graded", "hourly", *SPAN),
    ],
)


PARTNER_ALLOCATION_CONSERVATION_SQL = _span_hourly_sql(
    """, ranked AS (
    SELECT p.date, p.rounded_hour, p.event, p.organization_id, coalesce(p.adunit, '') AS adunit, coalesce(p.media_type, '') AS media_type,
           coalesce(p.network, '') AS network, coalesce(p.domain, '') AS domain, coalesce(p.line_item, '') AS line_item,
           coalesce(p.advertiser, '') AS advertiser, coalesce(p.ad_deal_type, '') AS ad_deal_type,
           coalesce(p.demand_owner, '') AS demand_owner, coalesce(p.country, '') AS country,
           r.report_date, r.partner_name, r.property_code, r.geo, r.report_revenue,
           r.report_revenue * (CAST(p.event_count AS DOUBLE) / t.total) AS revenue
    FROM partner_pairs p
    JOIN partner_reports r ON p.date = r.report_date AND p.organization_id = r.property_code AND lower(p.country) = r.geo AND p.payer = r.partner_name
    JOIN partner_totals t ON p.date = t.date AND p.organization_id = t.organization_id AND p.country = t.country_key AND p.payer = t.payer
),
best AS (
    SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY date, rounded_hour, event, organization_id, adunit, media_type,
        network, domain, line_item, advertiser, ad_deal_type, demand_owner, country ORDER BY revenue DESC) = 1
),
assigned AS (
    SELECT b.report_date, b.partner_name, b.property_code, b.geo, b.report_revenue, b.revenue
    FROM hourly h JOIN best b ON h.date = b.date AND h.rounded_hour = b.rounded_hour AND h.event = b.event
      AND h.organization_id = b.organization_id AND coalesce(h.adunit, '') = b.adunit AND coalesce(h.media_type, '') = b.media_type
      AND coalesce(h.network, '') = b.network AND coalesce(h.domain, '') = b.domain AND coalesce(h.line_item, '') = b.line_item
      AND coalesce(h.advertiser, '') = b.advertiser AND coalesce(h.ad_deal_type, '') = b.ad_deal_type
      AND coalesce(h.demand_owner, '') = b.demand_owner AND coalesce(h.country, '') = b.country
)
SELECT report_date, partner_name, property_code, geo, any_value(report_revenue) AS report_revenue,
       sum(revenue) AS allocated_revenue, CAST(count(*) AS BIGINT) AS rows_updated,
       CASE WHEN any_value(report_revenue) = 0 THEN NULL ELSE sum(revenue) / any_value(report_revenue) END AS ratio
FROM assigned GROUP BY report_date, partner_name, property_code, geo""",
    [partner_ctes("partner_", "graded", "hourly", *SPAN)],
)


PARTNER_REPORT_UNMATCHED_SQL = (
    "WITH "
    + graded_events("graded", "TRUE")
    + """,
payers AS (
    SELECT date, organization_id, lower(country) AS geo, max(paying_entity) AS payer
    FROM graded WHERE event = 'served' AND network NOT IN ('GAM', 'HouseSSP')
    GROUP BY date, rounded_hour, event, organization_id, adunit, media_type, network, domain, line_item, ad_deal_type, demand_owner, country
),
reports AS (
    SELECT report_date, partner_name, property_code, lower(geo) AS geo, sum(revenue_usd) AS report_revenue,
           CAST(count(*) AS BIGINT) AS report_rows
    FROM demand_partner_reports GROUP BY 1, 2, 3, 4
)
SELECT * FROM reports r WHERE NOT EXISTS (
    SELECT 1 FROM payers p WHERE p.date = r.report_date AND p.organization_id = r.property_code AND p.geo = r.geo AND p.payer = r.partner_name
)"""
)

PAYER_CONFLICTS_SQL = (
    "WITH "
    + graded_events("graded", "TRUE")
    + """
SELECT date, rounded_hour, event, organization_id, adunit, media_type, network, domain, line_item, ad_deal_type, demand_owner, country,
       list_sort(list(DISTINCT paying_entity) FILTER (WHERE paying_entity IS NOT NULL)) AS payers,
       max(paying_entity) AS chosen, CAST(count(*) AS BIGINT) AS events
FROM graded WHERE event = 'served' AND network NOT IN ('GAM', 'HouseSSP')
GROUP BY ALL HAVING count(DISTINCT paying_entity) > 1"""
)

TRANSFER_DUPLICATE_KEYS_SQL = """
WITH d AS (
    SELECT lower(session_id) AS session_id, line_item_id, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(DISTINCT cpm_usd) AS BIGINT) AS n_prices, min(cpm_usd) AS min_cpm, max(cpm_usd) AS max_cpm
    FROM gam_data_transfer WHERE session_id IS NOT NULL AND line_item_id IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1
),
e AS (SELECT lower(sessionid) AS session_id, line_item AS line_item_id, count(*) AS n FROM ad_events WHERE network = 'GAM' GROUP BY 1, 2)
SELECT d.*, CAST(coalesce(e.n, 0) AS BIGINT) AS matched_events
FROM d LEFT JOIN e ON d.session_id = e.session_id AND d.line_item_id = e.line_item_id
"""

_GAM_PAIRS = f"""
WITH ev AS (SELECT {UTC_DATE} AS date, * FROM ad_events WHERE network = 'GAM'),
pairs AS (
    SELECT ev.date, ev.line_item, ev.cpm, ev.sessionid, ev.timestamp, count(t.cpm_usd) AS pairs_n, sum(t.cpm_usd) AS paired_cpm
    FROM (SELECT *, row_number() OVER () AS eid FROM ev) ev
    LEFT JOIN gam_data_transfer t ON lower(ev.sessionid) = lower(t.session_id) AND ev.line_item = t.line_item_id
    GROUP BY ev.eid, ev.date, ev.line_item, ev.cpm, ev.sessionid, ev.timestamp
)"""

ESTIMATE_VS_ACTUAL_BY_LINE_ITEM_SQL = (
    _GAM_PAIRS
    + """
SELECT date, line_item, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE pairs_n > 0) AS BIGINT) AS matched_events,
       sum(cpm) / 1000.0 AS estimated_revenue,
       sum(CASE WHEN pairs_n > 0 THEN paired_cpm ELSE cpm END) / 1000.0 AS actual_revenue,
       CASE WHEN sum(cpm) = 0 THEN NULL ELSE (sum(CASE WHEN pairs_n > 0 THEN paired_cpm ELSE cpm END) / 1000.0) / (sum(cpm) / 1000.0) END AS uplift
FROM pairs GROUP BY ALL"""
)

GAM_MATCH_COVERAGE_SQL = (
    _GAM_PAIRS
    + f""",
evd AS (
    SELECT date, count(*) AS gam_events, count(*) FILTER (WHERE sessionid IS NOT NULL AND line_item IS NOT NULL) AS keyed_events,
           count(*) FILTER (WHERE pairs_n >= 1) AS matched, count(*) FILTER (WHERE pairs_n >= 2) AS multi_matched
    FROM pairs GROUP BY date
),
keys AS (SELECT DISTINCT lower(sessionid) AS sk, line_item AS lk FROM ad_events WHERE network = 'GAM'),
trd AS (
    SELECT {UTC_DATE} AS date,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.sk = lower(t.session_id) AND k.lk = t.line_item_id))
               AS orphan_transfers
    FROM gam_data_transfer t GROUP BY 1
)
SELECT coalesce(evd.date, trd.date) AS date, CAST(coalesce(gam_events, 0) AS BIGINT) AS gam_events,
       CAST(coalesce(keyed_events, 0) AS BIGINT) AS keyed_events, CAST(coalesce(matched, 0) AS BIGINT) AS matched,
       CAST(coalesce(multi_matched, 0) AS BIGINT) AS multi_matched, CAST(coalesce(orphan_transfers, 0) AS BIGINT) AS orphan_transfers,
       CASE WHEN coalesce(gam_events, 0) = 0 THEN NULL ELSE CAST(coalesce(matched, 0) AS DOUBLE) / gam_events END AS match_rate
FROM evd FULL OUTER JOIN trd ON evd.date = trd.date"""
)

MAPPING_KEY_CHECK_SQL = """
SELECT line_item_id, CAST(count(*) AS BIGINT) AS n,
       list_sort(list(DISTINCT advertiser) FILTER (WHERE advertiser IS NOT NULL)) AS advertisers
FROM line_items_mapping GROUP BY line_item_id HAVING count(*) > 1
"""

SYNDICATION_TOTAL_MISMATCH_SQL = """
SELECT *, total_revenue - (flat_fee + revenue_share) AS difference
FROM syndication_revenue WHERE abs(total_revenue - (flat_fee + revenue_share)) > 0.005
"""

SSP_OWN_INVENTORY_CHECK_SQL = f"""
WITH r AS (
    SELECT report_date AS date, publisher_id AS organization_id, placement_type AS placement,
           sum(impressions) AS report_impressions, sum(revenue_usd) AS report_revenue
    FROM ssp_report WHERE site_type IN ('own_site', 'own_player') AND publisher_id IS NOT NULL GROUP BY 1, 2, 3
),
e AS (
    SELECT {UTC_DATE} AS date, organization_id, CASE WHEN media_type = 'banner' THEN 'display' ELSE media_type END AS placement,
           count(*) AS event_impressions, sum(cpm) / 1000.0 AS event_revenue
    FROM ad_events WHERE event = 'served' AND network = 'HouseSSP' GROUP BY 1, 2, 3
)
SELECT coalesce(r.date, e.date) AS date, coalesce(r.organization_id, e.organization_id) AS organization_id,
       coalesce(r.placement, e.placement) AS placement,
       CAST(coalesce(report_impressions, 0) AS BIGINT) AS report_impressions, coalesce(report_revenue, 0) AS report_revenue,
       CAST(coalesce(event_impressions, 0) AS BIGINT) AS event_impressions, coalesce(event_revenue, 0) AS event_revenue,
       coalesce(report_revenue, 0) - coalesce(event_revenue, 0) AS revenue_gap
FROM r FULL OUTER JOIN e ON r.date = e.date AND r.organization_id = e.organization_id AND r.placement = e.placement
"""

EVENT_DUPLICATES_SQL = """
SELECT timestamp, event, organization_id, adunit, media_type, network, cpm, sessionid, url, line_item, ad_deal_type,
       demand_owner, paying_entity, country, CAST(count(*) AS BIGINT) AS copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ad_events GROUP BY ALL HAVING count(*) >= 2
"""

LATE_EVENT_PROFILE_SQL = f"""
WITH e AS (
    SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour_start, timezone('UTC', timestamp) AS ts,
           timezone('UTC', ingested_at) AS ing, {UTC_DATE} AS d
    FROM ad_events
)
SELECT timezone('UTC', hour_start) AS hour_start, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE ing < hour_start + INTERVAL 2 HOUR) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE NOT ing < hour_start + INTERVAL 2 HOUR AND ing < CAST(d AS TIMESTAMP) + INTERVAL 4 DAY) AS BIGINT) AS within_lookback,
       CAST(count(*) FILTER (WHERE NOT ing < hour_start + INTERVAL 2 HOUR AND NOT ing < CAST(d AS TIMESTAMP) + INTERVAL 4 DAY) AS BIGINT) AS very_late,
       CAST(floor(max(epoch_us(ing) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY hour_start
"""

ADS_PER_PAGEVIEW_SQL = f"""
SELECT {UTC_DATE} AS date, organization_id,
       CAST(count(*) FILTER (WHERE event = 'pageView') AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event = 'served') AS BIGINT) AS served,
       CASE WHEN count(*) FILTER (WHERE event = 'pageView') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE event = 'served') AS DOUBLE) / count(*) FILTER (WHERE event = 'pageView') END AS ads_per_pageview,
       CASE WHEN count(*) FILTER (WHERE event = 'pageView') = 0 THEN NULL
            ELSE 1000.0 * (coalesce(sum(cpm) FILTER (WHERE event = 'served'), 0) / 1000.0) / count(*) FILTER (WHERE event = 'pageView') END AS rpm
FROM ad_events GROUP BY 1, 2
"""

UNMAPPED_LINE_ITEMS_SQL = """
SELECT line_item, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE event = 'served') AS BIGINT) AS served,
       sum(cpm) / 1000.0 AS estimated_revenue, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       CAST(count(DISTINCT organization_id) AS BIGINT) AS organizations
FROM ad_events e WHERE line_item IS NOT NULL AND NOT EXISTS (SELECT 1 FROM line_items_mapping m WHERE m.line_item_id = e.line_item)
GROUP BY line_item
"""

SESSION_SUMMARY_SQL = """
SELECT sessionid, CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE event = 'pageView') AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event = 'served') AS BIGINT) AS served, sum(cpm) / 1000.0 AS estimated_revenue,
       min(timestamp) AS first_event, max(timestamp) AS last_event, CAST(count(DISTINCT organization_id) AS BIGINT) AS organizations,
       coalesce(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), []) AS countries
FROM ad_events WHERE sessionid IS NOT NULL GROUP BY sessionid
"""

ADVERTISER_NAME_VARIANTS_SQL = """
WITH f AS (SELECT lower(regexp_replace(advertiser, '^\\s+|\\s+$', '', 'g')) AS folded_name, advertiser FROM line_items_mapping)
SELECT folded_name, list_sort(list(DISTINCT advertiser)) AS spellings, CAST(count(*) AS BIGINT) AS line_items
FROM f WHERE folded_name <> '' GROUP BY folded_name HAVING count(DISTINCT advertiser) >= 2
"""


def _arrival_sql(run_date: dt.date = RUN_DATE) -> str:
    start = run_date - dt.timedelta(days=3)
    window = ", ".join(_d(start + dt.timedelta(days=i)) for i in range(4))
    parts = []
    for name, expr in [
        ("ad_events", UTC_DATE),
        ("gam_data_transfer", UTC_DATE),
        ("ssp_report", "report_date"),
        ("demand_partner_reports", "report_date"),
        ("syndication_revenue", "transaction_date"),
    ]:
        parts.append(
            f"""SELECT '{name}' AS source, max({expr}) AS latest_date,
       CAST(count(*) FILTER (WHERE {expr} = {_d(run_date)}) AS BIGINT) AS rows_on_run_date,
       (SELECT coalesce(list_sort(list(w.d)), []) FROM (SELECT unnest([{window}]) AS d) w
        WHERE w.d NOT IN (SELECT {expr} FROM {name} WHERE {expr} IS NOT NULL)) AS missing_dates,
       count(*) FILTER (WHERE {expr} = {_d(run_date)}) > 0 AS ready
FROM {name}"""
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_ARRIVAL_STATUS_SQL = _arrival_sql()

HEAVY_HITTER_LINE_ITEMS_SQL = """
WITH c AS (SELECT line_item, count(*) AS n FROM ad_events WHERE line_item IS NOT NULL GROUP BY line_item)
SELECT line_item, CAST(n AS BIGINT) AS approx_events FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""
