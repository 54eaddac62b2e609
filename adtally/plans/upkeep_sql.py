"""Independent SQL (DuckDB dialect) for the jobs that keep revenue current or compare its states."""

from __future__ import annotations

import datetime as dt

from adtally.plans.ledger_sql import (
    GRAIN_SQL, RUN_DATE, SPAN, _dates_where, backfill_ctes, daily_ctes, gam_ctes, graded_events, partner_ctes, rollup_cte, update_cte,
)

_START = RUN_DATE - dt.timedelta(days=3)
_EXISTING = f"timezone('UTC', e.ingested_at) < TIMESTAMP '{RUN_DATE + dt.timedelta(days=1)} 00:00:00'"
_UTC_DAY = "CAST(timezone('UTC', timestamp) AS DATE)"

# Hours without late events hold all their events already, so in the end every hour does.
LATE_EVENT_RESTATEMENT_SQL = (
    "WITH "
    + ",\n".join(
        [
            graded_events("graded", f"{_dates_where(_START, RUN_DATE)} AND {_EXISTING}"),
            rollup_cte("hourly", "graded"),
            gam_ctes("gam_", "graded", _START, RUN_DATE),
            partner_ctes("partner_", "graded", "hourly", _START, RUN_DATE),
            update_cte("updated", "hourly", ["gam_corr", "partner_corr"]),
        ]
    )
    + "\nSELECT * FROM updated"
)

_KNOWN = "timezone('UTC', e.ingested_at) < date_trunc('day', timezone('UTC', e.timestamp)) + INTERVAL 34 HOUR"
DEADLINE_REVENUE_REVISION_SQL = (
    "WITH "
    + ",\n".join(
        [
            backfill_ctes("f_", *SPAN),
            graded_events("known", f"{_dates_where(*SPAN)} AND {_KNOWN}"),
            rollup_cte("known_hourly", "known"),
            partner_ctes("known_partner_", "known", "known_hourly", *SPAN),
            update_cte("known_final", "known_hourly", ["known_partner_corr"]),
            daily_ctes(*SPAN),
        ]
    )
    + """,
early AS (
    SELECT date, organization_id, sum(revenue) AS revenue, sum(event_count) FILTER (rounded_hour IS NOT NULL) AS events
    FROM (SELECT * FROM known_final UNION ALL SELECT * FROM ssp_rows UNION ALL SELECT * FROM synd_rows) GROUP BY 1, 2
),
late AS (
    SELECT date, organization_id, sum(revenue) AS revenue, sum(event_count) FILTER (rounded_hour IS NOT NULL) AS events
    FROM f_ledger GROUP BY 1, 2
)
SELECT coalesce(e.date, l.date), coalesce(e.organization_id, l.organization_id), coalesce(e.revenue, 0), coalesce(l.revenue, 0),
       coalesce(l.revenue, 0) / nullif(coalesce(e.revenue, 0), 0), CAST(coalesce(l.events, 0) - coalesce(e.events, 0) AS BIGINT)
FROM early e FULL JOIN late l ON e.date = l.date AND e.organization_id = l.organization_id
"""
)

ACTUAL_REVENUE_UPKEEP_SQL = (
    "WITH "
    + graded_events("graded", "e.network = 'GAM'")
    + f""",
prices AS (
    SELECT lower(session_id) AS sk, line_item_id AS lk, sum(cpm_usd) AS total FROM gam_data_transfer WHERE line_item_id IS NOT NULL GROUP BY 1, 2
)
SELECT {GRAIN_SQL}, sum(coalesce(p.total, g.cpm)) / 1000.0 AS revenue, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(p.total) AS BIGINT) AS priced_events
FROM graded g LEFT JOIN prices p ON lower(g.sessionid) = p.sk AND g.line_item = p.lk
GROUP BY {GRAIN_SQL}
"""
)

PARTNER_RATE_CARD_DRIFT_SQL = f"""
WITH reported AS (
    SELECT report_date AS date, partner_name, property_code, lower(geo) AS geo, sum(revenue_usd) AS r FROM demand_partner_reports GROUP BY ALL
),
estimated AS (
    SELECT {_UTC_DAY} AS date, paying_entity, organization_id, lower(country) AS geo, sum(cpm) / 1000.0 AS e
    FROM ad_events WHERE event = 'served' AND network NOT IN ('GAM', 'HouseSSP') GROUP BY ALL
),
daily AS (
    SELECT r.date, partner_name, property_code, sum(r) AS r, sum(e) AS e
    FROM reported r JOIN estimated e ON r.date = e.date AND partner_name = paying_entity AND property_code = organization_id AND r.geo = e.geo
    GROUP BY ALL
)
SELECT d.date, d.partner_name, d.property_code, d.r, d.e, d.r / nullif(d.e, 0) AS ratio,
       sum(b.r) / nullif(sum(b.e), 0) AS baseline, (d.r / nullif(d.e, 0)) / nullif(sum(b.r) / nullif(sum(b.e), 0), 0) AS drift
FROM daily d LEFT JOIN daily b
  ON b.partner_name = d.partner_name AND b.property_code = d.property_code AND b.date BETWEEN d.date - 3 AND d.date - 1
GROUP BY d.date, d.partner_name, d.property_code, d.r, d.e
"""

PAYER_DAILY_REVENUE_SQL = (
    "WITH "
    + backfill_ctes("", *SPAN)
    + f""",
payers AS (SELECT {GRAIN_SQL}, max(paying_entity) AS payer FROM graded GROUP BY {GRAIN_SQL})
SELECT l.date, CASE l.event WHEN 'ssp_external' THEN 'HouseSSP' WHEN 'syndication' THEN l.advertiser ELSE p.payer END AS payer,
       sum(l.revenue), CAST(sum(l.event_count) AS BIGINT), count(*)
FROM ledger l LEFT JOIN payers p ON {" AND ".join(f"l.{c.strip()} IS NOT DISTINCT FROM p.{c.strip()}" for c in GRAIN_SQL.split(","))}
GROUP BY 1, 2
"""
)

PAGE_DAILY_REVENUE_SQL = f"""
WITH prices AS (
    SELECT lower(session_id) AS sk, line_item_id AS lk, avg(cpm_usd) AS price FROM gam_data_transfer WHERE line_item_id IS NOT NULL GROUP BY 1, 2
)
SELECT {_UTC_DAY} AS date, organization_id, regexp_extract(regexp_replace(url, '^[A-Za-z]+://', ''), '^[^?#]*') AS page,
       count(*) FILTER (event = 'pageView'), count(*) FILTER (event = 'served'), sum(coalesce(price, cpm)) / 1000.0
FROM ad_events LEFT JOIN prices ON network = 'GAM' AND lower(sessionid) = sk AND line_item = lk
GROUP BY 1, 2, 3
"""


def _repeated(table: str, keys: str, revenue: str, names: str) -> str:
    return f"""SELECT '{table}' AS source, {names}, count(*) AS copies, count(DISTINCT CAST(t AS VARCHAR)) AS distinct_rows,
       sum({revenue}) AS revenue, min({revenue}) AS min_revenue, max({revenue}) AS max_revenue
FROM {table} t GROUP BY {keys} HAVING count(*) > 1"""


REPORT_REPEATED_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _repeated(
            "ssp_report", "report_date, publisher_id, placement_type, site_type, country_code", "revenue_usd",
            "report_date, publisher_id AS organization_id, NULL AS partner_name, placement_type AS media_type, site_type, NULL AS ad_unit, country_code AS country",
        ),
        _repeated(
            "syndication_revenue", "transaction_date, content_property, partner_name", "total_revenue",
            "transaction_date, content_property, partner_name, NULL, NULL, NULL, NULL",
        ),
        _repeated(
            "demand_partner_reports", "report_date, property_code, partner_name, ad_unit, geo", "revenue_usd",
            "report_date, property_code, partner_name, NULL, NULL, ad_unit, geo",
        ),
    ]
)


def _moment(hours: int, day: dt.date = RUN_DATE) -> str:
    return f"TIMESTAMP '{dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)}'"


def _rolled_by_run(hour: int) -> str:
    """CTE ``hours_{hour}``: run_date's rows as the hourly runs up to ``hour`` roll them up."""
    in_time = f"ingested < least(date_trunc('hour', ts) + INTERVAL 2 HOUR, {_moment(hour + 1)})"
    rows = f"(SELECT * FROM graded WHERE date = DATE '{RUN_DATE}' AND ts < {_moment(hour + 1)} AND {in_time})"
    return rollup_cte(f"hours_{hour}", rows)


def _arrived(name: str, hour: int) -> str:
    return f"{name} AS (SELECT * FROM graded WHERE ingested < {_moment(hour)})"


def _hours_from(hour: int) -> str:
    return f"(date = DATE '{RUN_DATE}' AND rounded_hour >= {hour})"


# Partner revenue comes in runs 9 and 10, ad-server prices in 16 and 17; the second price run covers all rows of the first.
SCHEDULED_LEDGER_DAY_SQL = (
    "WITH "
    + ",\n".join(
        [
            graded_events("graded", _dates_where(_START, RUN_DATE)),
            *[_rolled_by_run(h) for h in (9, 10, 17, 23)],
            *[_arrived(f"arrived_{h}", h) for h in (0, 10, 11, 18)],
            rollup_cte("earlier", f"(SELECT * FROM arrived_0 WHERE date < DATE '{RUN_DATE}')"),
            "before_9 AS (SELECT * FROM earlier UNION ALL SELECT * FROM hours_9)",
            partner_ctes("p9_", "arrived_10", "before_9", _START, RUN_DATE),
            update_cte("after_9", "before_9", ["p9_corr"]),
            f"before_10 AS (SELECT * FROM after_9 WHERE NOT {_hours_from(9)} UNION ALL SELECT * FROM hours_10 WHERE {_hours_from(9)})",
            partner_ctes("p10_", "arrived_11", "before_10", _START, RUN_DATE),
            update_cte("after_10", "before_10", ["p10_corr"]),
            f"before_17 AS (SELECT * FROM after_10 WHERE NOT {_hours_from(10)} UNION ALL SELECT * FROM hours_17 WHERE {_hours_from(10)})",
            gam_ctes("g17_", "arrived_18", _START, RUN_DATE),
            update_cte("after_17", "before_17", ["g17_corr"]),
            daily_ctes(_START, RUN_DATE),
        ]
    )
    + f"""
SELECT * FROM after_17 WHERE NOT {_hours_from(17)} UNION ALL SELECT * FROM hours_23 WHERE {_hours_from(17)}
UNION ALL SELECT * FROM ssp_rows UNION ALL SELECT * FROM synd_rows"""
)

SSP_EXTERNAL_OVERLAP_SQL = f"""
WITH reported AS (
    SELECT report_date AS date, publisher_id AS organization_id, placement_type AS placement,
           sum(revenue_usd) FILTER (site_type IN ('external', 'ext_player')) AS external_revenue,
           coalesce(sum(revenue_usd) FILTER (site_type IN ('own_site', 'own_player')), 0) AS own_revenue
    FROM ssp_report GROUP BY 1, 2, 3
),
served AS (
    SELECT {_UTC_DAY} AS date, organization_id, CASE media_type WHEN 'banner' THEN 'display' ELSE media_type END AS placement, sum(cpm) / 1000.0 AS event_revenue
    FROM ad_events WHERE event = 'served' AND network = 'HouseSSP' GROUP BY 1, 2, 3
)
SELECT *, greatest(0, least(event_revenue - own_revenue, external_revenue))
FROM reported JOIN served USING (date, organization_id, placement) WHERE external_revenue IS NOT NULL
"""

LANDING_PAGE_REVENUE_SQL = """
WITH prices AS (
    SELECT lower(session_id) AS sk, line_item_id AS lk, avg(cpm_usd) AS price FROM gam_data_transfer WHERE line_item_id IS NOT NULL GROUP BY 1, 2
),
priced AS (
    SELECT e.*, regexp_extract(regexp_replace(url, '^[A-Za-z]+://', ''), '^[^?#]*') AS page, coalesce(price, cpm) AS paid,
           nullif(sessionid, 'not-set') AS session
    FROM ad_events e LEFT JOIN prices ON network = 'GAM' AND lower(sessionid) = sk AND line_item = lk
),
landings AS (
    SELECT session, organization_id, page FROM priced WHERE session IS NOT NULL AND event = 'pageView' AND page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session ORDER BY timestamp, organization_id NULLS FIRST, page) = 1
)
SELECT l.organization_id, l.page, count(DISTINCT p.session), count(*) FILTER (event = 'pageView'), count(*) FILTER (event = 'served'), sum(paid) / 1000.0
FROM priced p LEFT JOIN landings l ON p.session = l.session GROUP BY 1, 2
"""

ADVERTISER_REACH_FREQUENCY_SQL = """
WITH per_session AS (
    SELECT advertiser, sessionid, count(*) AS f FROM ad_events JOIN (SELECT DISTINCT * FROM line_items_mapping) ON line_item = line_item_id
    WHERE event = 'served' AND sessionid <> 'not-set' GROUP BY 1, 2
),
levels AS (SELECT DISTINCT advertiser, f FROM per_session)
SELECT l.advertiser, l.f, count(*) FILTER (s.f = l.f), count(*), CAST(sum(s.f - l.f) AS BIGINT)
FROM levels l JOIN per_session s ON s.advertiser = l.advertiser AND s.f >= l.f GROUP BY 1, 2
"""


def _stored(cte: str) -> str:
    """The CTE computed once, since later runs read it several times."""
    return cte.replace(" AS (", " AS MATERIALIZED (")


def ledger_revision_history_sql(start: dt.date = SPAN[0], end: dt.date = SPAN[1]) -> str:
    """The runs of ``[start, end]`` one after the other, then a version wherever a figure differs from the run before."""
    first = start - dt.timedelta(days=3)
    ctes, figures, previous = [graded_events("graded", _dates_where(start, end)), daily_ctes(first, end)], [], None
    for i in range((end - start).days + 1):
        day = start + dt.timedelta(days=i)
        since, before = day - dt.timedelta(days=3), day - dt.timedelta(days=1)
        earlier = f"SELECT * FROM {previous} UNION ALL " if previous else ""
        ctes += [
            _stored(f"arrived{i} AS (SELECT * FROM graded WHERE ingested < {_moment(24, day)} AND date BETWEEN DATE '{since}' AND DATE '{day}')"),
            rollup_cte(f"hours{i}", f"(SELECT * FROM arrived{i} WHERE date = DATE '{day}')"),
            _stored(f"before{i} AS ({earlier}SELECT * FROM hours{i})"),
            gam_ctes(f"g{i}_", f"arrived{i}", since, day, actuals_end=before),
            partner_ctes(f"p{i}_", f"arrived{i}", f"before{i}", since, before),
            _stored(update_cte(f"after{i}", f"before{i}", [f"g{i}_corr", f"p{i}_corr"])),
        ]
        previous = f"after{i}"
        rows = " UNION ALL ".join([f"SELECT * FROM {previous}", *[f"SELECT * FROM {t} WHERE date < DATE '{day}'" for t in ("ssp_rows", "synd_rows")]])
        figures.append(f"""SELECT date, organization_id, event, DATE '{day}' AS run, sum(revenue) AS revenue, CAST(sum(event_count) AS BIGINT) AS event_count
FROM ({rows}) GROUP BY 1, 2, 3""")
    return "WITH " + ",\n".join(ctes) + f""",
figures AS ({" UNION ALL ".join(figures)}),
compared AS (
    SELECT *, lag(revenue) OVER runs AS old_revenue, lag(event_count) OVER runs AS old_count
    FROM figures WINDOW runs AS (PARTITION BY date, organization_id, event ORDER BY run)
)
SELECT date, organization_id, event, run AS valid_from, lead(run) OVER (PARTITION BY date, organization_id, event ORDER BY run) AS valid_to, revenue, event_count
FROM compared WHERE old_count IS DISTINCT FROM event_count OR abs(revenue - old_revenue) > 1e-9 * greatest(abs(revenue), abs(old_revenue))
"""


LEDGER_REVISION_HISTORY_SQL = ledger_revision_history_sql()
