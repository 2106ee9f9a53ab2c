"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant is the query's definition written independently of the Spark
code, over the raw tables registered as views under their own names. Tests
run both and compare. SQL here is deliberately naive (pairwise band join,
whole-table windows): it is a specification for small data, not a plan.
"""

from __future__ import annotations

_WS = r"[\s\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _valid_day(y: str, m: str, d: str, hh: str = "0", mi: str = "0", ss: str = "0") -> str:
    """Timestamp from parts, null unless they name a real day and time."""
    text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {m}, {d}, {hh}, {mi}, {ss})"
    return f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"


def _parse(x: str, formats=("dmy", "ymd", "mdy", "ymdhms")) -> str:
    t = _trim(x)
    dmy = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    ymd = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    ymdhms = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"

    def g(rx, i):
        return f"CAST(regexp_extract({t}, '{rx}', {i}) AS INTEGER)"

    parts = {
        "dmy": f"CASE WHEN regexp_full_match({t}, '{dmy}') THEN {_valid_day(g(dmy, 3), g(dmy, 2), g(dmy, 1))} END",
        "mdy": f"CASE WHEN regexp_full_match({t}, '{dmy}') THEN {_valid_day(g(dmy, 3), g(dmy, 1), g(dmy, 2))} END",
        "ymd": f"CASE WHEN regexp_full_match({t}, '{ymd}') THEN {_valid_day(g(ymd, 1), g(ymd, 2), g(ymd, 3))} END",
        "ymdhms": (
            f"CASE WHEN regexp_full_match({t}, '{ymdhms}') THEN "
            f"{_valid_day(*[g(ymdhms, i) for i in range(1, 7)])} END"
        ),
    }
    return "coalesce(" + ", ".join(parts[f] for f in formats) + ")"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )


def _client(x: str) -> str:
    t = _trim(x)
    low = f"lower({t})"
    words = f"regexp_split_to_array({t}, '{_WS}+')"
    return f"""CASE
      WHEN {t} IS NULL OR {t} = '' THEN 'Unknown Client'
      WHEN strpos({t}, ' - ') > 0 THEN {_trim(f"split_part({t}, ' - ', 1)")}
      WHEN strpos({low}, ' para ') > 0 THEN {_title(_trim(f"split_part({low}, ' para ', 2)"))}
      WHEN len({words}) = 1 THEN {t}
      WHEN lower({words}[-1]) LIKE '%project%' OR lower({words}[-1]) LIKE '%proyecto%'
        THEN array_to_string({words}[1:len({words}) - 1], ' ')
      ELSE array_to_string({words}[1:2], ' ')
    END"""


HISTORY_SNAPSHOT = """
SELECT client_name, project_name, close_date, bu, amount, lead_time, payment_terms, probability,
       paid_in_advance, created_at, load_seq, load_row
FROM (
  SELECT *, row_number() OVER (PARTITION BY client_name, project_name, close_date
                               ORDER BY load_seq DESC, load_row DESC) AS rn
  FROM client_history
) WHERE rn = 1
"""

CLIENT_MODAL_TERMS = f"""
WITH snap AS ({HISTORY_SNAPSHOT}),
c AS (
  SELECT client_name, payment_terms AS terms, count(*) AS n_rows, max(close_date) AS last_close
  FROM snap WHERE payment_terms IS NOT NULL AND payment_terms <> '' GROUP BY 1, 2
)
SELECT client_name, terms, n_rows, n_terms_rows FROM (
  SELECT *, sum(n_rows) OVER (PARTITION BY client_name) AS n_terms_rows,
         row_number() OVER (PARTITION BY client_name ORDER BY n_rows DESC, last_close DESC, terms ASC) AS rn
  FROM c
) WHERE rn = 1
"""

HISTORY_STATS = f"""
WITH snap AS ({HISTORY_SNAPSHOT})
SELECT count(*) AS total_projects,
       count(DISTINCT client_name) AS distinct_clients,
       count(*) FILTER (WHERE payment_terms IS NOT NULL AND payment_terms <> '') AS with_terms,
       count(lead_time) AS with_lead_time,
       CASE WHEN count(*) > 0 THEN with_terms / count(*) ELSE 0 END AS terms_coverage,
       CASE WHEN count(*) > 0 THEN with_lead_time / count(*) ELSE 0 END AS lead_time_coverage
FROM snap
"""

UPLOAD_ADMISSION = """
SELECT file_id, file_name, kind, size_bytes,
       (suffix(file_name, '.xlsx') AND size_bytes <= 52428800) AS admitted,
       CASE WHEN NOT suffix(file_name, '.xlsx') THEN 'invalid_format'
            WHEN size_bytes > 52428800 THEN 'too_large' END AS reason
FROM upload_files
"""

PROBABILITY_MIX = """
SELECT probability, count(*) AS n_lines,
       coalesce(probability = 1.0, false) AS is_100, coalesce(probability > 1, false) AS scale_100
FROM (SELECT DISTINCT ON (file_id, row_idx) * FROM pipeline_rows)
GROUP BY probability
"""

_LINES = "(SELECT DISTINCT ON (file_id, row_idx) * FROM pipeline_rows)"

FUNNEL_ROWS_STANDARDIZED = f"""
SELECT file_id, row_idx, opportunity_name, {_client('opportunity_name')} AS client_name, account_name,
       regexp_replace({_trim("regexp_replace(bu, '[↑↓→←]', '', 'g')")}, '{_WS}+', ' ', 'g') AS bu,
       amount, coalesce(gross_margin, 0) AS gross_margin, probability,
       CASE WHEN date_trunc('month', {_parse('close_date')}) < TIMESTAMP '2025-11-01'
            THEN TIMESTAMP '2025-11-30 00:00:00' ELSE {_parse('close_date')} END AS close_date,
       {_parse('invoice_date')} AS invoice_date, {_parse('sat_date')} AS sat_date,
       CASE WHEN lead_time IS NOT NULL THEN greatest(lead_time, 4.0) END AS lead_time,
       lead_time AS lead_time_original, payment_terms, coalesce(paid_in_advance, 0) AS paid_in_advance, region,
       CASE WHEN starts_with(upper({_trim('region')}), 'US') THEN 'LLC'
            WHEN starts_with(upper({_trim('region')}), 'MX') THEN 'SAPI' ELSE 'Sin Clasificar' END AS company
FROM {_LINES}
"""

FUNNEL_ROWS_COMPLETED = f"""
WITH std AS ({FUNNEL_ROWS_STANDARDIZED}),
snap AS ({HISTORY_SNAPSHOT}),
modal AS ({CLIENT_MODAL_TERMS}),
band AS (
  SELECT s.file_id, s.row_idx, avg(h.lead_time) AS m
  FROM std s JOIN snap h ON h.client_name = s.client_name AND h.lead_time IS NOT NULL
   AND h.amount >= 0.5 * s.amount AND h.amount <= 1.5 * s.amount
  WHERE s.lead_time IS NULL AND s.amount > 0
  GROUP BY 1, 2
),
allc AS (SELECT client_name, avg(lead_time) AS m FROM snap WHERE lead_time IS NOT NULL GROUP BY 1),
j AS (
  SELECT s.*, m.terms AS hist_terms,
         CASE WHEN s.amount = 0 THEN a.m WHEN s.amount > 0 THEN b.m END AS hist_mean
  FROM std s
  LEFT JOIN modal m ON m.client_name = s.client_name
  LEFT JOIN band b ON b.file_id = s.file_id AND b.row_idx = s.row_idx
  LEFT JOIN allc a ON a.client_name = s.client_name
)
SELECT file_id, row_idx, opportunity_name, client_name, account_name, bu, amount, gross_margin, probability,
       close_date, invoice_date, sat_date,
       CASE WHEN lead_time IS NOT NULL THEN lead_time
            WHEN hist_mean IS NOT NULL AND hist_mean <> 0 THEN hist_mean
            WHEN amount >= 0 AND amount < 50000 THEN 6.0 WHEN amount >= 50000 AND amount < 200000 THEN 10.0
            WHEN amount >= 200000 AND amount < 500000 THEN 16.0 WHEN amount >= 500000 THEN 24.0 ELSE 8.0 END AS lead_time,
       lead_time_original,
       CASE WHEN lead_time IS NOT NULL THEN 'original'
            WHEN hist_mean IS NOT NULL AND hist_mean <> 0 THEN 'historical' ELSE 'estimated' END AS lead_time_source,
       CASE WHEN payment_terms IS NOT NULL AND payment_terms <> '' THEN payment_terms
            WHEN hist_terms IS NOT NULL THEN hist_terms ELSE 'NET 30' END AS payment_terms,
       CASE WHEN payment_terms IS NOT NULL AND payment_terms <> '' THEN 'original'
            WHEN hist_terms IS NOT NULL THEN 'historical' ELSE 'default' END AS payment_terms_source,
       paid_in_advance, region, company
FROM j
"""

VALID_OPPORTUNITIES = f"""
SELECT file_id, row_idx, opportunity_name, client_name, account_name, bu, amount, probability, close_date,
       lead_time, lead_time_original, lead_time_source, payment_terms, payment_terms_source,
       CASE WHEN paid_in_advance > 0 THEN paid_in_advance END AS paid_in_advance,
       CASE WHEN gross_margin > 0 THEN gross_margin END AS gross_margin,
       company, invoice_date, sat_date
FROM ({FUNNEL_ROWS_COMPLETED})
WHERE lead_time IS NOT NULL AND opportunity_name IS NOT NULL AND amount IS NOT NULL AND close_date IS NOT NULL
  AND probability IS NOT NULL AND amount > 0 AND bu IS NOT NULL AND bu <> '' AND upper(bu) <> 'NAN'
  AND probability >= 0 AND probability < 1.0 AND lead_time > 0 AND bu IN ('ICT', 'FCT', 'IAT', 'REP', 'SWD')
"""


def _weeks(ts: str, w: str) -> str:
    return f"({ts} + to_microseconds(CAST(round({w} * 604800000000) AS BIGINT)))"


BILLING_EVENTS = f"""
WITH v AS ({VALID_OPPORTUNITIES}),
d AS (
  SELECT *, bu IN ('ICT', 'REP') AS single, {_weeks('close_date', 'lead_time')} AS after_lead,
         close_date + INTERVAL 30 DAY AS dr,
         {_weeks("close_date + INTERVAL 30 DAY", 'lead_time')} AS fat,
         {_weeks("close_date + INTERVAL 30 DAY", 'lead_time')} + INTERVAL 30 DAY AS sat
  FROM v
),
e AS (
  SELECT *, 'INICIO' AS stage, close_date AS event_date, paid_in_advance AS ev_amount FROM d
   WHERE paid_in_advance IS NOT NULL
  UNION ALL SELECT *, 'SAT', coalesce(sat_date, after_lead), amount - paid_in_advance FROM d
   WHERE single AND paid_in_advance IS NOT NULL AND amount - paid_in_advance > 0
  UNION ALL SELECT *, 'Final', coalesce(invoice_date, after_lead), amount FROM d
   WHERE single AND paid_in_advance IS NULL
  UNION ALL SELECT *, 'INICIO', close_date, amount * 0.30 FROM d WHERE NOT single AND paid_in_advance IS NULL
  UNION ALL SELECT *, 'DR', dr, amount * 0.30 FROM d WHERE NOT single AND paid_in_advance IS NULL
  UNION ALL SELECT *, 'FAT', fat, amount * 0.30 FROM d WHERE NOT single AND paid_in_advance IS NULL
  UNION ALL SELECT *, 'SAT', sat, amount * 0.10 FROM d WHERE NOT single AND paid_in_advance IS NULL
  UNION ALL SELECT *, 'DR', dr, (amount - paid_in_advance) * 3 / 7 FROM d
   WHERE NOT single AND paid_in_advance IS NOT NULL AND amount - paid_in_advance > 0
  UNION ALL SELECT *, 'FAT', fat, (amount - paid_in_advance) * 3 / 7 FROM d
   WHERE NOT single AND paid_in_advance IS NOT NULL AND amount - paid_in_advance > 0
  UNION ALL SELECT *, 'SAT', sat, (amount - paid_in_advance) / 7 FROM d
   WHERE NOT single AND paid_in_advance IS NOT NULL AND amount - paid_in_advance > 0
)
SELECT file_id, row_idx, opportunity_name, bu, company, stage, event_date,
       CAST(date_trunc('month', event_date) AS DATE) AS month_start, ev_amount AS amount,
       ev_amount * probability * CASE WHEN abs(probability - 0.6) < 0.01 THEN 0.60 ELSE 0.40 END AS amount_adjusted,
       probability, lead_time, lead_time_original, gross_margin
FROM e
"""

MONTHLY_DISTRIBUTION = f"""
SELECT month_start, strftime(month_start, '%B %Y') AS month_label, sum(amount_adjusted) AS total_adjusted,
       count(*) AS n_events
FROM ({BILLING_EVENTS}) GROUP BY month_start
"""

LLC_BACKLOG_CLEAN = f"""
SELECT file_id, row_idx, project, invoice_status, coalesce(invoice_amount, 0) AS invoice_amount, invoice_date,
       CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
       CASE WHEN b IN ('', 'nan', 'None') THEN NULL ELSE b END AS main_bu,
       customer, location, coalesce(quoted_cost, 0) AS quoted_cost
FROM (
  SELECT *, {_trim(f"regexp_replace({_trim('main_bu')}, '[↑↓→←⬆⬇➡⬅]', '', 'g')")} AS b
  FROM (SELECT DISTINCT ON (file_id, row_idx) * FROM llc_backlog)
)
WHERE lower({_trim('invoice_status')}) = 'pending' AND invoice_date IS NOT NULL
"""

ORACLE_SQL = {
    "history_snapshot": HISTORY_SNAPSHOT,
    "client_modal_terms": CLIENT_MODAL_TERMS,
    "history_stats": HISTORY_STATS,
    "upload_admission": UPLOAD_ADMISSION,
    "probability_mix": PROBABILITY_MIX,
    "funnel_rows_standardized": FUNNEL_ROWS_STANDARDIZED,
    "funnel_rows_completed": FUNNEL_ROWS_COMPLETED,
    "valid_opportunities": VALID_OPPORTUNITIES,
    "billing_events": BILLING_EVENTS,
    "monthly_distribution": MONTHLY_DISTRIBUTION,
    "llc_backlog_clean": LLC_BACKLOG_CLEAN,
}


def _num(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({t} AS DOUBLE) END"


SAPI_BACKLOG_CLEAN = f"""
SELECT file_id, row_idx, project_name, status, location, main_bu, customer, po,
       CASE WHEN sh > 1 THEN sh / 100 ELSE sh END AS share,
       po * CASE WHEN sh > 1 THEN sh / 100 ELSE sh END AS billing_amount,
       cost, cost_tbd, bdate AS billing_date, CAST(date_trunc('month', bdate) AS DATE) AS month_start
FROM (
  SELECT *, coalesce({_num('total_po')}, 0) AS po, coalesce({_num('billing_pct')}, 0) AS sh,
         coalesce({_num('cost_of_sale')}, 0) AS cost,
         coalesce(upper({_trim('cost_of_sale')}) = 'TBD', false) AS cost_tbd,
         {_parse('billing_date', ('dmy', 'ymd', 'ymdhms'))} AS bdate
  FROM (SELECT DISTINCT ON (file_id, row_idx) * FROM sapi_backlog)
  WHERE lower({_trim('status')}) IN ('abierto', 'on hold')
    AND (location IS NULL OR upper({_trim('location')}) NOT IN ('LLC', '0'))
    AND (project_name IS NULL OR upper({_trim('project_name')}) <> 'NOT FOUND')
) WHERE bdate IS NOT NULL
"""

SAPI_BACKLOG_BILLING = f"""
WITH c AS ({SAPI_BACKLOG_CLEAN}),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY file_id, row_idx) AS rn
    FROM c WHERE project_name IS NOT NULL
  ) WHERE rn = 1
),
m AS (SELECT project_name, month_start, sum(billing_amount) AS amount FROM c
      WHERE project_name IS NOT NULL GROUP BY 1, 2)
SELECT m.project_name, m.month_start, m.amount,
       CASE WHEN b IS NULL OR b = '' OR lower(b) IN ('nan', 'none') THEN 'N/A' ELSE b END AS bu,
       f.location, f.status, f.customer, f.po AS total_po,
       CAST(CAST(round(f.share * 100) AS BIGINT) AS VARCHAR) || '%' AS share_text, f.cost
FROM m JOIN (
  SELECT *, {_trim(f"regexp_replace(regexp_replace(main_bu, '[↑↓→←⬆⬇➡⬅]', '', 'g'), '{_WS}+', ' ', 'g')")} AS b FROM f
) f USING (project_name)
"""

LLC_BACKLOG_BILLING = f"""
WITH c AS ({LLC_BACKLOG_CLEAN}),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project ORDER BY file_id, row_idx) AS rn,
           sum(invoice_amount) OVER (PARTITION BY project) AS total_po
    FROM c WHERE project IS NOT NULL
  ) WHERE rn = 1
)
SELECT c.project, c.month_start, sum(c.invoice_amount) AS amount, coalesce(any_value(f.main_bu), 'N/A') AS bu,
       'LLC' AS location, 'Pending' AS status, any_value(f.customer) AS customer, any_value(f.total_po) AS total_po,
       '100%' AS share_text, any_value(f.quoted_cost) AS cost
FROM c JOIN f USING (project) GROUP BY c.project, c.month_start
"""

BACKLOG_SUMMARY = f"""
WITH s AS ({SAPI_BACKLOG_CLEAN}), l AS ({LLC_BACKLOG_CLEAN}),
r AS (
  SELECT 'SAPI' AS source,
         count(DISTINCT project_name) + max(CASE WHEN project_name IS NULL THEN 1 ELSE 0 END) AS n_projects,
         coalesce(sum(billing_amount), 0) AS total_billing, coalesce(sum(po), 0) AS total_po,
         count(DISTINCT CASE WHEN cost_tbd THEN project_name END) AS n_tbd_projects
  FROM s
  UNION ALL
  SELECT 'LLC', count(DISTINCT project) + max(CASE WHEN project IS NULL THEN 1 ELSE 0 END),
         coalesce(sum(invoice_amount), 0), coalesce(sum(invoice_amount), 0), 0
  FROM l
)
SELECT source, CAST(coalesce(n_projects, 0) AS BIGINT) AS n_projects, total_billing, total_po,
       CAST(n_tbd_projects AS BIGINT) AS n_tbd_projects FROM r
UNION ALL
SELECT 'TOTAL', CAST(sum(coalesce(n_projects, 0)) AS BIGINT), sum(total_billing), sum(total_po),
       CAST(sum(n_tbd_projects) AS BIGINT) FROM r
"""

_EVENTS_ORDERED = f"""
SELECT *, CASE stage WHEN 'INICIO' THEN 0 WHEN 'DR' THEN 1 WHEN 'FAT' THEN 2 WHEN 'SAT' THEN 3 ELSE 4 END AS ord
FROM ({BILLING_EVENTS})
"""

FORECAST_TABLE = f"""
WITH e AS ({_EVENTS_ORDERED}),
first AS (
  SELECT opportunity_name, bu, company FROM (
    SELECT *, row_number() OVER (PARTITION BY opportunity_name, bu ORDER BY file_id, row_idx, ord) AS rn FROM e
  ) WHERE rn = 1
),
m AS (SELECT opportunity_name, bu, month_start, sum(amount_adjusted) AS amount FROM e GROUP BY 1, 2, 3)
SELECT m.opportunity_name, m.bu, m.month_start, first.company, m.amount,
       sum(m.amount) OVER (PARTITION BY m.opportunity_name, m.bu) AS row_total
FROM m JOIN first USING (opportunity_name, bu)
"""

COST_OF_SALE_TABLE = f"""
WITH e AS ({_EVENTS_ORDERED}),
g AS (
  SELECT opportunity_name, bu,
         sum(amount_adjusted) AS total_adjusted,
         arg_min(struct_pack(gm := gross_margin, p := probability, c := company), struct_pack(f := file_id, r := row_idx, o := ord)) AS f1,
         arg_max(month_start, struct_pack(d := event_date, f := -file_id, r := -row_idx, o := -ord)) AS cost_month
  FROM e GROUP BY 1, 2
)
SELECT opportunity_name, bu, f1.c AS company, total_adjusted,
       coalesce(f1.gm, 0) * f1.p * CASE WHEN abs(f1.p - 0.6) < 0.01 THEN 0.60 ELSE 0.40 END AS gm_adjusted,
       CASE WHEN total_adjusted > 0
            THEN total_adjusted - coalesce(f1.gm, 0) * f1.p * CASE WHEN abs(f1.p - 0.6) < 0.01 THEN 0.60 ELSE 0.40 END
            ELSE 0 END AS cost_of_sale,
       cost_month
FROM g
"""

FORECAST_SUMMARY = f"""
SELECT coalesce(sum(amount_adjusted), 0) AS total_adjusted, count(DISTINCT opportunity_name) AS n_opportunities,
       count(*) AS n_events, min(event_date) AS first_date, max(event_date) AS last_date,
       coalesce(12 * (year(max(event_date)) - year(min(event_date))) + month(max(event_date)) - month(min(event_date)) + 1, 0)
         AS duration_months
FROM ({BILLING_EVENTS})
"""

CLIENT_PROFILES = f"""
WITH snap AS ({HISTORY_SNAPSHOT}), modal AS ({CLIENT_MODAL_TERMS}),
g AS (SELECT client_name, count(*) AS n_projects, avg(lead_time) AS al, avg(amount) AS aa,
             max(close_date) AS last_close_text FROM snap GROUP BY 1)
SELECT g.client_name, g.n_projects, CASE WHEN al IS NULL OR al = 0 THEN 8.0 ELSE al END AS avg_lead_time,
       coalesce(aa, 0) AS avg_amount, last_close_text, {_parse('last_close_text', ('dmy',)).replace(_trim('last_close_text'), 'last_close_text')} AS last_close_date,
       coalesce(modal.terms, 'NET 30') AS usual_terms
FROM g LEFT JOIN modal USING (client_name)
"""

EXCLUSION_REASONS = f"""
WITH c AS ({FUNNEL_ROWS_COMPLETED}),
r AS (
  SELECT 'lead_time_null' AS reason, count(*) FILTER (WHERE lead_time IS NULL) AS n FROM c
  UNION ALL SELECT 'name_null', count(*) FILTER (WHERE opportunity_name IS NULL) FROM c
  UNION ALL SELECT 'amount_null', count(*) FILTER (WHERE amount IS NULL) FROM c
  UNION ALL SELECT 'amount_not_positive', count(*) FILTER (WHERE amount <= 0) FROM c
  UNION ALL SELECT 'bu_invalid', count(*) FILTER (WHERE bu IS NULL OR bu = '' OR upper(bu) = 'NAN') FROM c
  UNION ALL SELECT 'close_date_null', count(*) FILTER (WHERE close_date IS NULL) FROM c
  UNION ALL SELECT 'probability_null', count(*) FILTER (WHERE probability IS NULL) FROM c
  UNION ALL SELECT 'probability_100', count(*) FILTER (WHERE probability >= 1.0) FROM c
)
SELECT reason, n AS n_lines FROM r WHERE n > 0
"""

STATUS_BANDS = f"""
WITH l AS {_LINES},
b AS (
  SELECT CASE WHEN probability IS NULL THEN 'Desconocido'
              WHEN (CASE WHEN probability <= 1 THEN probability * 100 ELSE probability END) >= 75 THEN 'Alta'
              WHEN (CASE WHEN probability <= 1 THEN probability * 100 ELSE probability END) >= 50 THEN 'Media'
              WHEN (CASE WHEN probability <= 1 THEN probability * 100 ELSE probability END) >= 25 THEN 'Baja'
              ELSE 'Muy Baja' END AS band
  FROM l
)
SELECT k.band, count(b.band) AS n_lines
FROM (VALUES ('Alta'), ('Media'), ('Baja'), ('Muy Baja'), ('Desconocido')) k(band) LEFT JOIN b USING (band)
GROUP BY k.band
"""

TOP_PROJECTS = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, opportunity_name, bu) AS INTEGER) AS rank,
       opportunity_name, bu, company, total
FROM (SELECT DISTINCT opportunity_name, bu, company, row_total AS total FROM ({FORECAST_TABLE}))
ORDER BY total DESC, opportunity_name, bu LIMIT 10
"""

ORACLE_SQL.update({
    "sapi_backlog_clean": SAPI_BACKLOG_CLEAN,
    "sapi_backlog_billing": SAPI_BACKLOG_BILLING,
    "llc_backlog_billing": LLC_BACKLOG_BILLING,
    "backlog_summary": BACKLOG_SUMMARY,
    "forecast_table": FORECAST_TABLE,
    "cost_of_sale_table": COST_OF_SALE_TABLE,
    "forecast_summary": FORECAST_SUMMARY,
    "client_profiles": CLIENT_PROFILES,
    "exclusion_reasons": EXCLUSION_REASONS,
    "status_bands": STATUS_BANDS,
    "top_projects": TOP_PROJECTS,
})


BU_DISTRIBUTION = f"""
WITH b AS (SELECT bu, sum(amount_adjusted) AS total_adjusted FROM ({BILLING_EVENTS}) GROUP BY bu)
SELECT bu, total_adjusted,
       CASE WHEN sum(total_adjusted) OVER () <> 0 THEN 100 * total_adjusted / sum(total_adjusted) OVER () ELSE 0 END AS share_pct
FROM b
"""

COMPANY_DISTRIBUTION = f"""
WITH b AS (SELECT coalesce(company, 'Sin Clasificar') AS company, sum(amount_adjusted) AS total_adjusted
           FROM ({BILLING_EVENTS}) GROUP BY 1)
SELECT company, total_adjusted,
       CASE WHEN sum(total_adjusted) OVER () <> 0 THEN 100 * total_adjusted / sum(total_adjusted) OVER () ELSE 0 END AS share_pct
FROM b
"""

RISK_BANDS = f"""
WITH e AS (
  SELECT CASE WHEN probability < 0.3 THEN 'high_risk' WHEN probability < 0.7 THEN 'medium_risk' ELSE 'low_risk' END AS band,
         amount_adjusted FROM ({BILLING_EVENTS})
)
SELECT k.band, count(e.band) AS n_events, coalesce(sum(e.amount_adjusted), 0) AS amount
FROM (VALUES ('high_risk'), ('medium_risk'), ('low_risk')) k(band) LEFT JOIN e USING (band) GROUP BY k.band
"""

TABLE_KPIS = f"""
SELECT count(DISTINCT (opportunity_name, bu)) AS n_projects, count(DISTINCT bu) AS n_bus,
       count(DISTINCT opportunity_name) AS n_names, coalesce(sum(amount), 0) AS total
FROM ({FORECAST_TABLE})
"""

PIA_OVER_AMOUNT = f"""
SELECT file_id, row_idx, opportunity_name, bu, amount, paid_in_advance,
       paid_in_advance - amount AS excess, paid_in_advance / amount AS ratio
FROM ({VALID_OPPORTUNITIES}) WHERE paid_in_advance > amount
"""

MERGED_OPPORTUNITY_GROUPS = f"""
SELECT opportunity_name, bu, count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
       arg_min(probability, (file_id, row_idx)) AS first_probability,
       min(probability) AS min_probability, max(probability) AS max_probability,
       count(DISTINCT probability) AS n_distinct_probability, sum(amount) AS total_amount
FROM ({VALID_OPPORTUNITIES}) GROUP BY opportunity_name, bu HAVING count(*) >= 2
"""

CUMULATIVE_TIMELINE = f"""
SELECT month_start, total_adjusted,
       sum(total_adjusted) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM ({MONTHLY_DISTRIBUTION})
"""

TOP_MONTHS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_adjusted DESC, month_start) AS INTEGER) AS rank,
       month_start, month_label, total_adjusted
FROM ({MONTHLY_DISTRIBUTION}) ORDER BY total_adjusted DESC, month_start LIMIT 5
"""

CLIENT_NAME_DERIVATION = f"""
SELECT file_id, row_idx, opportunity_name, {_client('opportunity_name')} AS client_name FROM {_LINES}
"""

PROCESSING_SUMMARY = f"""
WITH c AS ({FUNNEL_ROWS_COMPLETED}),
k AS (
  SELECT *, (lead_time IS NOT NULL AND opportunity_name IS NOT NULL AND amount IS NOT NULL AND close_date IS NOT NULL
             AND probability IS NOT NULL AND amount > 0 AND bu IS NOT NULL AND bu <> '' AND upper(bu) <> 'NAN'
             AND probability >= 0 AND probability < 1.0 AND lead_time > 0
             AND bu IN ('ICT', 'FCT', 'IAT', 'REP', 'SWD')) AS keep
  FROM c
)
SELECT count(*) AS original_lines, count(*) FILTER (WHERE keep) AS valid_lines,
       count(*) FILTER (WHERE probability = 1.0) AS excluded_100_percent,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE keep) / count(*) ELSE 0 END AS success_rate,
       count(*) FILTER (WHERE lead_time_original < 4) AS lead_time_adjusted,
       count(*) FILTER (WHERE lead_time_source = 'historical') AS lead_time_historical,
       count(*) FILTER (WHERE lead_time_source = 'estimated') AS lead_time_estimated,
       count(*) FILTER (WHERE payment_terms_source = 'historical') AS terms_historical,
       count(*) FILTER (WHERE payment_terms_source = 'default') AS terms_default,
       min(close_date) FILTER (WHERE keep) AS min_close_date, max(close_date) FILTER (WHERE keep) AS max_close_date
FROM k
"""

ORACLE_SQL.update({
    "bu_distribution": BU_DISTRIBUTION,
    "company_distribution": COMPANY_DISTRIBUTION,
    "risk_bands": RISK_BANDS,
    "table_kpis": TABLE_KPIS,
    "pia_over_amount": PIA_OVER_AMOUNT,
    "merged_opportunity_groups": MERGED_OPPORTUNITY_GROUPS,
    "cumulative_timeline": CUMULATIVE_TIMELINE,
    "top_months": TOP_MONTHS,
    "client_name_derivation": CLIENT_NAME_DERIVATION,
    "processing_summary": PROCESSING_SUMMARY,
})
