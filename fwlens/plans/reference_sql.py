"""Reference SQL for the queries: an independent statement of each rule, for DuckDB.

The SQL runs over the input tables registered as views under their names
(``fw_export_lines``, ``export_files``, ``fw_activity_history``,
``source_lookup``, ``ip_registry``, ``country_codes``). It restates the
rules in a different way from the Spark code: lines are split with
``string_split`` (these statements do not cover quoted CSV fields, which
the unit tests check instead), patterns use RE2, and registry networks are
matched by a direct containment test instead of per-length equi-joins. The
test suite compares every query that has an entry here with its result.
"""

from __future__ import annotations

# Each export's latest delivery, its non-blank and blank lines, and the CSV fields.
CHOSEN_LINES = r"""
latest AS (
  SELECT export_name, delivery_id, delivered_at, deliveries FROM (
    SELECT export_name, delivery_id, delivered_at,
           count(*) OVER (PARTITION BY export_name) AS deliveries,
           row_number() OVER (PARTITION BY export_name ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM export_files) WHERE rn = 1
),
chosen AS (
  SELECT l.delivery_id, l.line_no, t.export_name,
         regexp_replace(l.line, '\r$', '') AS line
  FROM (SELECT DISTINCT delivery_id, line_no, line FROM fw_export_lines) l
  JOIN latest t ON t.delivery_id = l.delivery_id
),
fielded AS (
  SELECT delivery_id, line_no, export_name,
         regexp_matches(line, '^\s*$') AS blank,
         len(string_split(line, ','))::INTEGER AS n_fields,
         string_split(line, ',')[1] AS dow,
         string_split(line, ',')[2] AS odate,
         string_split(line, ',')[3] AS message,
         string_split(line, ',')[4] AS extra
  FROM chosen
)"""

# Every parsed field of every chosen line, and the line's outcome.
PARSED_LINES = CHOSEN_LINES + r""",
cut AS (
  SELECT *,
    regexp_replace(odate, '^\s+|\s+$', '', 'g') AS md,
    nullif(regexp_extract(message, '^\s*(\d{4})', 1), '') AS yr,
    regexp_extract(message, '^\s*\d{4}\s+(\d{1,2}):(\d{2}):(\d{2})\.(\d{1,6})\s+([AaPp][Mm])', ['h', 'mi', 's', 'f', 'ap']) AS clk,
    CASE WHEN instr(message, 'SRC=') > 0 THEN substr(message, instr(message, 'SRC=') + 4) END AS after_src,
    CASE WHEN instr(message, 'PROTO=') > 0 THEN substr(message, instr(message, 'PROTO=') + 6) END AS after_proto,
    CASE WHEN instr(message, 'DPT=') > 0 THEN substr(message, instr(message, 'DPT=') + 4) END AS after_dpt
  FROM fielded
),
parsed AS (
  SELECT delivery_id, line_no, export_name, blank, n_fields, dow, odate, message, extra,
    CASE WHEN regexp_matches(md, '^[A-Za-z]+\s+\d{1,2}$') THEN try_cast(
      yr || '-' || lpad(CAST(greatest(
        list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(md, '^[A-Za-z]+'))),
        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(md, '^[A-Za-z]+')))) AS VARCHAR), 2, '0')
      || '-' || lpad(regexp_extract(md, '\d{1,2}$'), 2, '0') AS DATE) END AS event_date,
    CASE WHEN clk.h <> '' AND try_cast(clk.h AS INT) BETWEEN 1 AND 12 AND try_cast(clk.mi AS INT) <= 59 AND try_cast(clk.s AS INT) <= 59
      THEN printf('%02d:%02d:%02d.%s',
        try_cast(clk.h AS INT) % 12 + CASE WHEN upper(clk.ap) = 'PM' THEN 12 ELSE 0 END,
        try_cast(clk.mi AS INT), try_cast(clk.s AS INT), rpad(clk.f, 6, '0')) END AS event_time,
    nullif(regexp_extract(message, '^[^\[]*\[([^\]]*)\]', 1), '') AS policy,
    nullif(regexp_extract(after_proto, '^\S*'), '') AS protocol,
    nullif(regexp_extract(after_src, '^[^\s(]*'), '') AS source,
    try_cast(nullif(regexp_extract(after_dpt, '^\d*'), '') AS INTEGER) AS dpt,
    coalesce(regexp_matches(message, '(^|\s)DF(\s|$)'), false) AS do_not_fragment,
    CASE WHEN regexp_matches(after_src, '^[^\s(]+\s*\([^)]*\)')
      THEN regexp_replace(regexp_extract(after_src, '^[^\s(]+\s*\(([^)]*)\)', 1), '^\s+|\s+$', '', 'g') END AS hostname
  FROM cut
),
classified AS (
  SELECT *,
    CASE WHEN blank THEN 'blank'
         WHEN n_fields <> 3 THEN 'bad_csv'
         WHEN event_date IS NULL THEN 'bad_date'
         WHEN event_time IS NULL THEN 'bad_time'
         WHEN policy IS NULL THEN 'no_policy'
         WHEN source IS NULL THEN 'no_source'
         WHEN contains(source, ':') THEN 'ipv6'
         ELSE 'packet' END AS outcome
  FROM parsed
),
packets AS (
  SELECT line_no AS id, regexp_replace(dow, '^\s+|\s+$', '', 'g') AS dow, event_date, event_time, policy,
         protocol, source, dpt, do_not_fragment, hostname, export_name AS batch_id,
         delivery_id, line_no
  FROM classified WHERE outcome = 'packet'
)"""

LEGACY = r"""
legacy AS (
  SELECT id, dow, event_date, event_time, policy, proto AS protocol, source,
    CASE WHEN (proto IS NULL OR upper(proto) NOT IN ('TCP', 'UDP')) AND dpt = year(event_date) % 100
         THEN NULL ELSE dpt END AS dpt,
    do_not_fragment,
    regexp_replace(hostname, '^\s+|\s+$', '', 'g') AS hostname,
    'legacy' AS batch_id
  FROM (SELECT *, nullif(regexp_extract(protocol, '^\s*(\S*)', 1), '') AS proto FROM fw_activity_history)
)"""

ACTIVITY = PARSED_LINES + "," + LEGACY + r""",
activity AS (
  SELECT id, dow, event_date, event_time, policy, protocol, source, dpt, do_not_fragment, hostname, batch_id FROM legacy
  UNION ALL
  SELECT id, dow, event_date, event_time, policy, protocol, source, dpt, do_not_fragment, hostname, batch_id FROM packets
)"""

NEWEST = r""",
newest AS (
  SELECT export_name FROM export_files ORDER BY delivered_at DESC, delivery_id DESC LIMIT 1
),
batch AS (
  SELECT p.* FROM packets p JOIN newest n ON p.batch_id = n.export_name
)"""

# Registry answers matched to sources by direct containment; ``sources`` is a subquery with a ``source`` column.
_REGISTRY = r"""
addr AS (
  SELECT source,
    CASE WHEN regexp_matches(source, '^\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}$')
          AND list_bool_and(list_transform(string_split(source, '.'), lambda x: TRY_CAST(x AS INT) <= 255))
      THEN list_reduce(list_transform(string_split(source, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS ip
  FROM ({sources})
),
nets AS (
  SELECT cidr, asn_country_code, error,
    list_reduce(list_transform(string_split(split_part(cidr, '/', 1), '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS net,
    CAST(split_part(cidr, '/', 2) AS INT) AS len
  FROM ip_registry
  WHERE regexp_matches(cidr, '^\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}/\d{{1,2}}$')
    AND CAST(split_part(cidr, '/', 2) AS INT) <= 32
    AND list_bool_and(list_transform(string_split(split_part(cidr, '/', 1), '.'), lambda x: TRY_CAST(x AS INT) <= 255))
),
hits AS (
  SELECT a.source, n.cidr, n.asn_country_code, n.error,
         row_number() OVER (PARTITION BY a.source ORDER BY n.len DESC, n.cidr) AS rn
  FROM addr a JOIN nets n
    ON a.ip IS NOT NULL AND (a.ip // CAST(pow(2, 32 - n.len) AS BIGINT)) = (n.net // CAST(pow(2, 32 - n.len) AS BIGINT))
),
matched AS (
  SELECT a.source, h.cidr IS NOT NULL AS matched, h.cidr, h.asn_country_code, h.error
  FROM addr a LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h ON a.source = h.source
),
codes AS (
  SELECT upper(trim(alpha2)) AS code, name FROM country_codes
),
labelled AS (
  SELECT m.source,
    CASE WHEN m.matched AND m.error IS NOT NULL
           THEN regexp_replace(split_part(m.error, 'http:', 1), '\s+$', '')
         WHEN NOT m.matched OR m.asn_country_code IS NULL OR trim(m.asn_country_code) = '' THEN 'unknown'
         ELSE coalesce(c.name, upper(trim(m.asn_country_code))) END AS country
  FROM matched m LEFT JOIN codes c ON c.code = upper(trim(m.asn_country_code))
)"""


def _registry(sources: str) -> str:
    return _REGISTRY.format(sources=sources)


REGISTRY = _registry("SELECT DISTINCT source FROM source_lookup")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip().rstrip(",") for c in ctes)


SCAN_EXPORT_LINES = _with(CHOSEN_LINES) + """
SELECT delivery_id, line_no, export_name, dow, odate, message, extra, n_fields
FROM fielded WHERE NOT blank"""

LATEST_DELIVERIES = _with(CHOSEN_LINES) + """
SELECT t.export_name, t.delivery_id, t.deliveries, coalesce(c.lines, 0)::BIGINT AS lines
FROM latest t LEFT JOIN (SELECT delivery_id, count(DISTINCT line_no) AS lines FROM fw_export_lines GROUP BY 1) c
  ON c.delivery_id = t.delivery_id"""

MANIFEST_RECONCILE = """
SELECT f.delivery_id, f.export_name, 'no_lines' AS problem, 0::BIGINT AS lines
FROM export_files f WHERE f.delivery_id NOT IN (SELECT DISTINCT delivery_id FROM fw_export_lines)
UNION ALL
SELECT delivery_id, NULL::VARCHAR, 'unknown_delivery', count(*)::BIGINT
FROM fw_export_lines WHERE delivery_id NOT IN (SELECT delivery_id FROM export_files) GROUP BY delivery_id"""


def _field(*cols: str) -> str:
    return _with(PARSED_LINES) + f"""
SELECT delivery_id, line_no, {', '.join(cols)} FROM parsed WHERE NOT blank AND n_fields >= 3"""


PARSE_EVENT_DATETIME = _field("event_date", "event_time")
PARSE_POLICY = _field("policy")
PARSE_PROTOCOL = _field("protocol")
PARSE_SOURCE_HOSTNAME = _field("source", "hostname")
PARSE_DEST_PORT = _field("dpt")
PARSE_DF_FLAG = _field("do_not_fragment")

PERIOD_LABEL = """
SELECT DISTINCT export_name, split_part(export_name, '.', 1) AS period FROM export_files"""

PARSE_EXPORTS = _with(PARSED_LINES) + """
SELECT id, dow, event_date, event_time, policy, protocol, source, dpt, do_not_fragment, hostname, batch_id FROM packets"""

REJECTED_LINES = _with(PARSED_LINES) + """
SELECT delivery_id, line_no, export_name AS batch_id, dow, odate, message, extra, outcome AS reject_reason
FROM classified WHERE outcome IN ('bad_csv', 'bad_date', 'bad_time', 'no_policy', 'no_source')"""

DROP_IPV6 = _with(PARSED_LINES) + """
SELECT delivery_id, line_no, export_name AS batch_id, source FROM classified WHERE outcome = 'ipv6'"""

LINE_ACCOUNTING = _with(PARSED_LINES) + """
SELECT t.export_name AS batch_id, t.delivery_id,
  count(c.outcome) FILTER (WHERE c.outcome = 'blank') AS blank_lines,
  count(c.outcome) FILTER (WHERE c.outcome <> 'blank') AS lines,
  count(c.outcome) FILTER (WHERE c.outcome = 'bad_csv') AS bad_csv,
  count(c.outcome) FILTER (WHERE c.outcome = 'bad_date') AS bad_date,
  count(c.outcome) FILTER (WHERE c.outcome = 'bad_time') AS bad_time,
  count(c.outcome) FILTER (WHERE c.outcome = 'no_policy') AS no_policy,
  count(c.outcome) FILTER (WHERE c.outcome = 'no_source') AS no_source,
  count(c.outcome) FILTER (WHERE c.outcome = 'ipv6') AS ipv6,
  count(c.outcome) FILTER (WHERE c.outcome = 'packet') AS packets
FROM latest t LEFT JOIN classified c ON c.export_name = t.export_name
GROUP BY t.export_name, t.delivery_id"""

ASSIGN_ROW_IDS = _with(PARSED_LINES) + """
SELECT batch_id, delivery_id, line_no, id FROM packets"""

IMPORT_LEGACY_ACTIVITY = _with(LEGACY) + """
SELECT * FROM legacy"""

DISTINCT_SOURCES = _with(PARSED_LINES) + """
SELECT DISTINCT source FROM packets"""

NEW_SOURCES = _with(PARSED_LINES) + """
SELECT DISTINCT source FROM packets WHERE source NOT IN (SELECT source FROM source_lookup)"""

PENDING_LOOKUPS = """
SELECT source, country FROM source_lookup WHERE country IS NULL OR lower(country) LIKE '%http%'"""

REGISTERED = PARSED_LINES + r""",
registered AS (
  SELECT source, country FROM source_lookup
  UNION ALL
  SELECT DISTINCT source, NULL::VARCHAR FROM packets WHERE source NOT IN (SELECT source FROM source_lookup)
)"""

PENDING_COUNT = _with(REGISTERED) + """
SELECT count(*) FILTER (WHERE country IS NULL) AS pending FROM registered"""

RUN_SUMMARY = _with(REGISTERED) + """
SELECT (SELECT count(*) FROM packets) AS entries,
       (SELECT count(DISTINCT source) FROM packets) AS unique_sources,
       (SELECT count(*) FILTER (WHERE country IS NULL) FROM registered) AS pending"""

BATCH_RUN_SUMMARY = _with(PARSED_LINES) + """
SELECT batch_id, count(*) AS entries, count(DISTINCT source) AS unique_sources,
       count(DISTINCT source) FILTER (WHERE source NOT IN (SELECT source FROM source_lookup)) AS new_sources
FROM packets GROUP BY batch_id"""

REGISTRY_MATCH = _with(REGISTRY) + """
SELECT source, matched, cidr, asn_country_code, error FROM matched"""

ERROR_LABEL = r"""
SELECT cidr, regexp_replace(split_part(error, 'http:', 1), '\s+$', '') AS label
FROM ip_registry WHERE error IS NOT NULL"""

CODE_TO_NAME = """
SELECT r.cidr, upper(trim(r.asn_country_code)) AS code, c.name,
       coalesce(c.name, upper(trim(r.asn_country_code))) AS label
FROM ip_registry r LEFT JOIN country_codes c ON c.alpha2 = upper(trim(r.asn_country_code))
WHERE trim(r.asn_country_code) <> ''"""

RESOLVE_COUNTRIES = _with(REGISTRY) + """
SELECT l.source, l.country FROM labelled l
WHERE l.source IN (SELECT source FROM source_lookup WHERE country IS NULL OR lower(country) LIKE '%http%')"""

LOOKUP_STATUS_COUNTS = """
SELECT status, count(*) AS rows FROM (
  SELECT CASE WHEN country IS NULL THEN 'pending'
              WHEN country IN (SELECT name FROM country_codes) THEN 'resolved'
              WHEN length(country) = 2 THEN 'code_only'
              WHEN country = 'unknown' THEN 'unknown'
              WHEN country = '' THEN 'empty'
              WHEN lower(country) LIKE '%http%' THEN 'retry_error'
              ELSE 'other' END AS status
  FROM source_lookup) GROUP BY status"""

LOOKUP_COVERAGE = _with(ACTIVITY) + """
SELECT source, count(*) AS packets, min(event_date) AS first_date, max(event_date) AS last_date
FROM activity WHERE source NOT IN (SELECT source FROM source_lookup) GROUP BY source"""

INVALID_SOURCE_ADDRESSES = _with(PARSED_LINES) + """
SELECT source, count(*) AS packets FROM packets
WHERE NOT (regexp_matches(source, '^\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}$')
           AND list_bool_and(list_transform(string_split(source, '.'), lambda x: TRY_CAST(x AS INT) <= 255)))
GROUP BY source"""

ACTIVITY_WITH_COUNTRY = _with(PARSED_LINES) + """
SELECT p.delivery_id, p.line_no, p.batch_id, p.source, l.country
FROM packets p LEFT JOIN source_lookup l ON l.source = p.source"""

_UNRESOLVED_BATCH = "(length(country) = 2 OR starts_with(country, 'HTTP') OR country IN ('', 'unknown'))"

UNRESOLVED_SOURCES = _with(PARSED_LINES + NEWEST) + f"""
SELECT b.source, l.country, count(*) AS packets
FROM batch b JOIN source_lookup l ON l.source = b.source
WHERE {_UNRESOLVED_BATCH.replace('country', 'l.country')}
GROUP BY b.source, l.country"""


def _top(frm: str, key: str, k: int | None, null_last: bool = False, by: str | None = None, order: str | None = None) -> str:
    order = order or f"hits DESC, {key} ASC{' NULLS LAST' if null_last else ''}"
    if by is None:
        limit = f" LIMIT {k}" if k is not None else ""
        return f"SELECT {key}, hits FROM ({frm}) ORDER BY {order}{limit}"
    keep = f" WHERE rn <= {k}" if k is not None else ""
    return (
        f"SELECT {by}, {key}, hits FROM (SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {order}) AS rn "
        f"FROM ({frm})){keep}"
    )


def _country_hits(src: str, lookup: str, by: str = "") -> str:
    g = f"{by}, " if by else ""
    return (
        f"SELECT {g}l.country, count(*) AS hits FROM {src} p LEFT JOIN {lookup} l ON l.source = p.source "
        f"GROUP BY {g}l.country"
    )


LATEST_TOP_PORTS = _with(PARSED_LINES + NEWEST) + "\n" + _top(
    "SELECT dpt, count(*) AS hits FROM batch WHERE dpt IS NOT NULL GROUP BY dpt", "dpt", 15)
LATEST_TOP_HOSTNAMES = _with(PARSED_LINES + NEWEST) + "\n" + _top(
    "SELECT hostname, count(*) AS hits FROM batch WHERE hostname IS NOT NULL GROUP BY hostname", "hostname", 15)
LATEST_POLICY_USAGE = _with(PARSED_LINES + NEWEST) + "\n" + _top(
    "SELECT policy, count(*) AS hits FROM batch GROUP BY policy", "policy", None, order="policy ASC")
LATEST_TOP_COUNTRIES = _with(PARSED_LINES + NEWEST) + "\n" + _top(
    _country_hits("batch", "source_lookup"), "country", 15, null_last=True)
LATEST_UNRESOLVED_COUNTRIES = _with(PARSED_LINES + NEWEST) + "\n" + _top(
    f"SELECT * FROM ({_country_hits('batch', 'source_lookup')}) WHERE {_UNRESOLVED_BATCH}", "country", None)

BATCH_TOP_PORTS = _with(PARSED_LINES) + "\n" + _top(
    "SELECT batch_id, dpt, count(*) AS hits FROM packets WHERE dpt IS NOT NULL GROUP BY batch_id, dpt", "dpt", 15, by="batch_id")
BATCH_TOP_HOSTNAMES = _with(PARSED_LINES) + "\n" + _top(
    "SELECT batch_id, hostname, count(*) AS hits FROM packets WHERE hostname IS NOT NULL GROUP BY batch_id, hostname",
    "hostname", 15, by="batch_id")
BATCH_POLICY_USAGE = _with(PARSED_LINES) + "\n" + _top(
    "SELECT batch_id, policy, count(*) AS hits FROM packets GROUP BY batch_id, policy", "policy", None, by="batch_id",
    order="policy ASC")
BATCH_TOP_COUNTRIES = _with(PARSED_LINES) + "\n" + _top(
    _country_hits("packets", "source_lookup", by="p.batch_id"), "country", 15, null_last=True, by="batch_id")
BATCH_UNRESOLVED_COUNTRIES = _with(PARSED_LINES) + "\n" + _top(
    f"SELECT * FROM ({_country_hits('packets', 'source_lookup', by='p.batch_id')}) WHERE {_UNRESOLVED_BATCH}",
    "country", None, by="batch_id")

HIST_TOP_COUNTRIES = _top("SELECT country, count(*) AS hits FROM source_lookup GROUP BY country", "country", 30, null_last=True)
HIST_TOP_COUNTRIES_14 = _top("SELECT country, count(*) AS hits FROM source_lookup GROUP BY country", "country", 14, null_last=True)

_UNRESOLVED_HIST = "(country = '' OR length(country) = 2 OR lower(country) LIKE '%http%' OR lower(country) = 'unknown')"

HIST_UNRESOLVED_COUNTRIES = _top(
    f"SELECT country, count(*) AS hits FROM source_lookup WHERE {_UNRESOLVED_HIST} GROUP BY country", "country", None)

HIST_TOP_PORTS = _with(ACTIVITY) + "\n" + _top(
    "SELECT dpt, count(*) AS hits FROM activity WHERE dpt IS NOT NULL GROUP BY dpt", "dpt", 15)

HIST_TOP_HOSTNAMES = _with(ACTIVITY) + r"""
SELECT hostname, hits FROM (
  SELECT lower(name) AS grp, min(name) AS hostname, count(*) AS hits
  FROM (SELECT regexp_replace(hostname, '^\s+|\s+$', '', 'g') AS name FROM activity)
  WHERE name IS NOT NULL AND name <> '' GROUP BY lower(name))
ORDER BY hits DESC, grp ASC LIMIT 15"""

HIST_POLICY_USAGE = _with(ACTIVITY) + r"""
SELECT policy, hits FROM (
  SELECT lower(name) AS grp, min(name) AS policy, count(*) AS hits
  FROM (SELECT regexp_replace(policy, '^\s+|\s+$', '', 'g') AS name FROM activity)
  WHERE lower(name) <> lower('WAN_LOCAL-default-D') GROUP BY lower(name))
ORDER BY grp"""

HIST_DATE_RANGE = _with(ACTIVITY) + """
SELECT min(event_date) AS start_date, max(event_date) AS end_date FROM activity"""

FINAL_LOOKUP = REGISTERED + "," + _registry(
    "SELECT DISTINCT source FROM registered WHERE country IS NULL OR lower(country) LIKE '%http%'"
) + r""",
final_lookup AS (
  SELECT r.source,
    CASE WHEN r.country IS NULL OR lower(r.country) LIKE '%http%' THEN l.country ELSE r.country END AS country
  FROM registered r LEFT JOIN labelled l ON l.source = r.source
)"""

REFRESHED_TOP_COUNTRIES = _with(FINAL_LOOKUP) + "\n" + _top(
    "SELECT country, count(*) AS hits FROM final_lookup GROUP BY country", "country", 30, null_last=True)
REFRESHED_UNRESOLVED_COUNTRIES = _with(FINAL_LOOKUP) + "\n" + _top(
    f"SELECT country, count(*) AS hits FROM final_lookup WHERE {_UNRESOLVED_HIST} GROUP BY country", "country", None)
REFRESHED_LATEST_TOP_COUNTRIES = _with(FINAL_LOOKUP + NEWEST) + "\n" + _top(
    _country_hits("batch", "final_lookup"), "country", 15, null_last=True)
REFRESHED_LATEST_UNRESOLVED = _with(FINAL_LOOKUP + NEWEST) + "\n" + _top(
    f"SELECT * FROM ({_country_hits('batch', 'final_lookup')}) WHERE {_UNRESOLVED_BATCH}", "country", None)

INCREMENTAL_RUN = _with(FINAL_LOOKUP) + """
SELECT source, country FROM final_lookup"""

REGISTER_SOURCES = _with(REGISTERED) + """
SELECT source, country FROM registered"""

REFRESH_COUNTRIES = _with(_registry(
    "SELECT DISTINCT source FROM source_lookup WHERE country IS NULL OR lower(country) LIKE '%http%'")) + """
SELECT s.source,
  CASE WHEN s.country IS NULL OR lower(s.country) LIKE '%http%' THEN l.country ELSE s.country END AS country
FROM source_lookup s LEFT JOIN labelled l ON l.source = s.source"""

LOAD_ACTIVITY = _with(ACTIVITY) + """
SELECT * FROM activity"""

VALIDATE_COUNTRY_CODES = r"""
SELECT alpha2, name, problem FROM (
  SELECT alpha2, name,
    CASE WHEN NOT coalesce(regexp_matches(upper(trim(alpha2)), '^[A-Z]{2}$'), false) THEN 'bad_code'
         WHEN count(*) OVER (PARTITION BY upper(trim(alpha2))) > 1 THEN 'duplicate_code'
         WHEN name IS NULL OR trim(name) = '' THEN 'no_name' END AS problem
  FROM country_codes) WHERE problem IS NOT NULL"""

TOP_SOURCES = _with(ACTIVITY) + """
SELECT s.source, s.packets, s.ports, s.first_date, s.last_date, l.country FROM (
  SELECT source, count(*) AS packets, count(DISTINCT dpt) AS ports,
         min(event_date) AS first_date, max(event_date) AS last_date
  FROM activity GROUP BY source ORDER BY packets DESC, source ASC LIMIT 15) s
LEFT JOIN source_lookup l ON l.source = s.source"""

DAILY_ACTIVITY = _with(ACTIVITY) + """
SELECT batch_id, event_date, count(*) AS packets, count(DISTINCT source) AS sources
FROM activity GROUP BY batch_id, event_date ORDER BY batch_id, event_date"""

VALIDATE_REGISTRY = r"""
SELECT cidr, problem FROM (
  SELECT cidr,
    CASE WHEN NOT valid THEN 'bad_cidr'
         WHEN net % CAST(pow(2, 32 - len) AS BIGINT) <> 0 THEN 'host_bits'
         WHEN count(*) OVER (PARTITION BY valid, net, len) > 1 THEN 'duplicate'
         WHEN coalesce(asn_country_code <> '', false) AND error IS NOT NULL THEN 'conflict' END AS problem
  FROM (
    SELECT cidr, asn_country_code, error, v AS valid,
      CASE WHEN v THEN list_reduce(list_transform(string_split(split_part(cidr, '/', 1), '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END AS net,
      CASE WHEN v THEN TRY_CAST(split_part(cidr, '/', 2) AS INT) END AS len
    FROM (
      SELECT *, coalesce(regexp_matches(cidr, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}/\d{1,2}$')
                 AND TRY_CAST(split_part(cidr, '/', 2) AS INT) <= 32
                 AND list_bool_and(list_transform(string_split(split_part(cidr, '/', 1), '.'), lambda x: TRY_CAST(x AS INT) <= 255)), false) AS v
      FROM ip_registry)))
WHERE problem IS NOT NULL"""


def _saved(report: str, sql: str, key: str, period: str) -> str:
    return (
        f"SELECT '{report}' AS report, ({period}) AS period, CAST({key} AS VARCHAR) AS label, "
        f"CAST(hits AS BIGINT) AS hits FROM ({sql})"
    )


_LATEST_PERIOD = "SELECT split_part(export_name, '.', 1) FROM export_files ORDER BY delivered_at DESC, delivery_id DESC LIMIT 1"
_HIST_PERIOD = (
    "SELECT strftime(start_date, '%Y-%m-%d') || ' - ' || strftime(end_date, '%Y-%m-%d') FROM (" + HIST_DATE_RANGE + ")"
)

SAVE_REPORTS = "\nUNION ALL\n".join([
    _saved("top_ports", LATEST_TOP_PORTS, "dpt", _LATEST_PERIOD),
    _saved("top_hostnames", LATEST_TOP_HOSTNAMES, "hostname", _LATEST_PERIOD),
    _saved("fw_policy_usage", LATEST_POLICY_USAGE, "policy", _LATEST_PERIOD),
    _saved("top_countries", LATEST_TOP_COUNTRIES, "country", _LATEST_PERIOD),
    _saved("no_countries", LATEST_UNRESOLVED_COUNTRIES, "country", _LATEST_PERIOD),
    _saved("top_countries_historical", HIST_TOP_COUNTRIES, "country", _HIST_PERIOD),
    _saved("no_countries_historical", HIST_UNRESOLVED_COUNTRIES, "country", _HIST_PERIOD),
    _saved("top_ports_historical", HIST_TOP_PORTS, "dpt", _HIST_PERIOD),
    _saved("top_hostnames_historical", HIST_TOP_HOSTNAMES, "hostname", _HIST_PERIOD),
    _saved("fw_policy_usage_historical", HIST_POLICY_USAGE, "policy", _HIST_PERIOD),
])

PORT_TRENDS = _with(ACTIVITY) + """,
counted AS (
  SELECT dpt,
    count(*) FILTER (WHERE event_date > (SELECT max(event_date) FROM activity) - 7) AS recent_hits,
    count(*) FILTER (WHERE event_date <= (SELECT max(event_date) FROM activity) - 7) AS earlier_hits
  FROM activity WHERE dpt IS NOT NULL GROUP BY dpt
),
shares AS (
  SELECT *, recent_hits / nullif((SELECT sum(recent_hits) FROM counted), 0) AS recent_share,
            earlier_hits / nullif((SELECT sum(earlier_hits) FROM counted), 0) AS earlier_share
  FROM counted
)
SELECT *, recent_share / nullif(earlier_share, 0) AS lift FROM shares"""

SCAN_SESSIONS = _with(PARSED_LINES) + """,
timed AS (
  SELECT p.source, p.event_date, p.event_time, p.dpt, f.device,
         CAST(p.event_date || ' ' || p.event_time AS TIMESTAMP) AS moment
  FROM packets p JOIN export_files f ON f.delivery_id = p.delivery_id
),
marked AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY source ORDER BY moment) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM timed
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY source ORDER BY moment, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT source, CAST(min(moment) AS DATE) AS first_date, arg_min(event_time, moment) AS first_time,
       CAST(max(moment) AS DATE) AS last_date, arg_max(event_time, moment) AS last_time,
       count(*) AS packets, count(DISTINCT device) AS firewalls, count(DISTINCT dpt) AS ports
FROM numbered GROUP BY source, session"""

# Every network of every address is tried: it is full if it holds as many addresses as fit, and the largest full one counts.
BUILD_BLOCKLIST = _with(ACTIVITY) + r""",
caught AS (
  SELECT list_reduce(list_transform(string_split(source, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS ip,
         count(*) AS packets
  FROM activity
  WHERE lower(trim(policy)) = 'wan_local-default-d'
    AND regexp_matches(source, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
    AND list_bool_and(list_transform(string_split(source, '.'), lambda x: TRY_CAST(x AS INT) <= 255))
  GROUP BY 1
),
public AS (
  SELECT * FROM caught WHERE ip // 16777216 <> 10 AND ip // 1048576 <> 172 * 16 + 1 AND ip // 65536 <> 192 * 256 + 168
),
tried AS (
  SELECT ip, packets, len, ip // CAST(pow(2, 32 - len) AS BIGINT) AS net FROM public, range(0, 33) r(len)
),
full_nets AS (
  SELECT len, net, sum(packets)::BIGINT AS packets FROM tried GROUP BY len, net HAVING count(*) = CAST(pow(2, 32 - len) AS BIGINT)
),
largest AS (
  SELECT f.*, f.net * CAST(pow(2, 32 - f.len) AS BIGINT) AS first FROM full_nets f
  WHERE NOT EXISTS (SELECT 1 FROM full_nets g WHERE g.len = f.len - 1 AND g.net = f.net // 2)
)
SELECT concat_ws('.', first // 16777216, first // 65536 % 256, first // 256 % 256, first % 256) || '/' || len AS cidr, packets
FROM largest"""

BLOCKLIST_BACKTEST = _with(ACTIVITY) + r""",
addressed AS (
  SELECT event_date, coalesce(lower(trim(policy)) = 'wan_local-default-d', false) AS hit,
         list_reduce(list_transform(string_split(source, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b) AS ip
  FROM activity
  WHERE regexp_matches(source, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
    AND list_bool_and(list_transform(string_split(source, '.'), lambda x: TRY_CAST(x AS INT) <= 255))
),
daily AS (
  SELECT event_date, ip, count(*) FILTER (hit) AS hits, count(*) FILTER (NOT hit) AS others FROM addressed
  WHERE ip // 16777216 <> 10 AND ip // 1048576 <> 172 * 16 + 1 AND ip // 65536 <> 192 * 256 + 168
  GROUP BY 1, 2
),
days AS (
  SELECT event_date, keep_days, sum(hits)::BIGINT AS hits FROM daily, (VALUES (1), (7), (30)) k(keep_days)
  GROUP BY 1, 2 HAVING sum(hits) > 0
),
listed AS (
  SELECT DISTINCT d.event_date, d.keep_days, p.ip FROM days d JOIN daily p
    ON p.hits > 0 AND p.event_date < d.event_date AND p.event_date >= d.event_date - d.keep_days
),
stopped AS (
  SELECT l.event_date, l.keep_days, count(*) AS listed, coalesce(sum(p.hits), 0)::BIGINT AS blocked,
         coalesce(sum(p.others), 0)::BIGINT AS other_packets
  FROM listed l LEFT JOIN daily p ON p.ip = l.ip AND p.event_date = l.event_date GROUP BY 1, 2
)
SELECT d.event_date, d.keep_days, coalesce(s.listed, 0) AS listed, d.hits, coalesce(s.blocked, 0) AS blocked,
       coalesce(s.other_packets, 0) AS other_packets, coalesce(s.blocked, 0) / d.hits AS blocked_share
FROM days d LEFT JOIN stopped s ON s.event_date = d.event_date AND s.keep_days = d.keep_days"""

ABUSE_REPORT = _with(ACTIVITY, _registry("SELECT DISTINCT source FROM activity")) + """
SELECT m.cidr, any_value(r.asn) AS asn, any_value(r.asn_registry) AS asn_registry, count(*) AS packets,
       count(DISTINCT a.source) AS sources, min(a.event_date) AS first_date, max(a.event_date) AS last_date
FROM activity a JOIN matched m ON m.source = a.source LEFT JOIN ip_registry r ON r.cidr = m.cidr
GROUP BY m.cidr"""

RECHECK_COUNTRIES = _with(REGISTRY) + """
SELECT s.source, s.country AS old_country,
  CASE WHEN s.country IS NULL OR lower(s.country) LIKE '%http%' THEN s.country
       ELSE coalesce(
         (SELECT nullif(c.name, '') FROM codes c WHERE m.error IS NULL AND c.code = upper(trim(m.asn_country_code))),
         (SELECT nullif(c.name, '') FROM codes c WHERE length(s.country) = 2 AND c.code = upper(s.country)),
         s.country) END AS country
FROM source_lookup s JOIN matched m ON m.source = s.source"""

# Loads are compared by the sorted list of all their rows.
REPAIR_HISTORY = """
WITH runs AS (
  SELECT *, id - row_number() OVER (PARTITION BY event_date ORDER BY id) AS run FROM fw_activity_history
),
loads AS (
  SELECT event_date, run, min(id) AS first_id,
    list_sort(list(CAST((dow, event_time, policy, protocol, source, dpt, do_not_fragment, hostname) AS VARCHAR))) AS content
  FROM runs GROUP BY event_date, run
),
copies AS (
  SELECT event_date, run, row_number() OVER (PARTITION BY event_date, content ORDER BY first_id) AS copy FROM loads
)
SELECT r.id, r.dow, r.event_date, r.event_time, r.policy, r.protocol, r.source, r.dpt, r.do_not_fragment, r.hostname
FROM runs r JOIN copies c ON c.event_date = r.event_date AND c.run = r.run AND c.copy = 1"""

_QUERIES = {
    "port_trends": PORT_TRENDS,
    "scan_sessions": SCAN_SESSIONS,
    "build_blocklist": BUILD_BLOCKLIST,
    "blocklist_backtest": BLOCKLIST_BACKTEST,
    "abuse_report": ABUSE_REPORT,
    "repair_history": REPAIR_HISTORY,
    "scan_export_lines": SCAN_EXPORT_LINES,
    "latest_deliveries": LATEST_DELIVERIES,
    "manifest_reconcile": MANIFEST_RECONCILE,
    "parse_event_datetime": PARSE_EVENT_DATETIME,
    "parse_policy": PARSE_POLICY,
    "parse_protocol": PARSE_PROTOCOL,
    "parse_source_hostname": PARSE_SOURCE_HOSTNAME,
    "parse_dest_port": PARSE_DEST_PORT,
    "parse_df_flag": PARSE_DF_FLAG,
    "period_label": PERIOD_LABEL,
    "parse_exports": PARSE_EXPORTS,
    "rejected_lines": REJECTED_LINES,
    "drop_ipv6": DROP_IPV6,
    "line_accounting": LINE_ACCOUNTING,
    "assign_row_ids": ASSIGN_ROW_IDS,
    "import_legacy_activity": IMPORT_LEGACY_ACTIVITY,
    "distinct_sources": DISTINCT_SOURCES,
    "new_sources": NEW_SOURCES,
    "pending_lookups": PENDING_LOOKUPS,
    "pending_count": PENDING_COUNT,
    "run_summary": RUN_SUMMARY,
    "batch_run_summary": BATCH_RUN_SUMMARY,
    "error_label": ERROR_LABEL,
    "code_to_name": CODE_TO_NAME,
    "validate_country_codes": VALIDATE_COUNTRY_CODES,
    "lookup_status_counts": LOOKUP_STATUS_COUNTS,
    "lookup_coverage": LOOKUP_COVERAGE,
    "invalid_source_addresses": INVALID_SOURCE_ADDRESSES,
    "activity_with_country": ACTIVITY_WITH_COUNTRY,
    "unresolved_sources": UNRESOLVED_SOURCES,
    "latest_top_ports": LATEST_TOP_PORTS,
    "latest_top_hostnames": LATEST_TOP_HOSTNAMES,
    "latest_policy_usage": LATEST_POLICY_USAGE,
    "latest_top_countries": LATEST_TOP_COUNTRIES,
    "latest_unresolved_countries": LATEST_UNRESOLVED_COUNTRIES,
    "batch_top_ports": BATCH_TOP_PORTS,
    "batch_top_hostnames": BATCH_TOP_HOSTNAMES,
    "batch_policy_usage": BATCH_POLICY_USAGE,
    "batch_top_countries": BATCH_TOP_COUNTRIES,
    "batch_unresolved_countries": BATCH_UNRESOLVED_COUNTRIES,
    "hist_top_countries": HIST_TOP_COUNTRIES,
    "hist_top_countries_14": HIST_TOP_COUNTRIES_14,
    "hist_unresolved_countries": HIST_UNRESOLVED_COUNTRIES,
    "hist_top_ports": HIST_TOP_PORTS,
    "hist_top_hostnames": HIST_TOP_HOSTNAMES,
    "hist_policy_usage": HIST_POLICY_USAGE,
    "hist_date_range": HIST_DATE_RANGE,
    "incremental_run": INCREMENTAL_RUN,
    "register_sources": REGISTER_SOURCES,
    "top_sources": TOP_SOURCES,
    "daily_activity": DAILY_ACTIVITY,
    "save_reports": SAVE_REPORTS,
    "load_activity": LOAD_ACTIVITY,
    "reload_export": LOAD_ACTIVITY,
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return dict(_QUERIES)
