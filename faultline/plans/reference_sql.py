"""Reference SQL (DuckDB dialect) for reports whose result SQL can state exactly.

Each statement reads the raw tables as views under their own names
(``span_events``, ``rule_requests``, ``llm_responses``, ``prices``) and
restates a report's rules independently of the Spark code: validation,
orphan promotion, latest delivery, hot fields, message templates and
fingerprints. The tests compare the Spark reports with these statements.

RE2 (DuckDB's regex engine) has neither Unicode ``\\s`` nor possessive
quantifiers, so white space is spelled out and the path mask is greedy.
"""

from __future__ import annotations


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# White space as Python's str.strip() sees it, as an RE2 class body.
_WS = (r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}")
# Message masks in order, RE2 form.
_MASKS = [
    (r"0x[0-9a-fA-F]+", "<hex>"),
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>"),
    (rf"(?:/[^/{_WS}]+)+/?", "<path>"),
    (r"""'[^']*'|"[^"]*\"""", "<str>"),
    (r"\p{Nd}+(?:\.\p{Nd}+)?", "<n>"),
    (rf"[{_WS}]+", " "),
]


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_lit(f'^[{_WS}]+|[{_WS}]+$')}, '', 'g')"


def _template(expr: str) -> str:
    text = _strip(expr)
    for pattern, repl in _MASKS:
        text = f"regexp_replace({text}, {_lit(pattern)}, {_lit(repl)}, 'g')"
    return f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN '' ELSE lower({_strip(text)}) END)"


def _fingerprint(etype: str, tool: str, agent: str, message: str) -> str:
    t = _strip(f"(CASE WHEN {etype} IS NULL OR {etype} = '' THEN 'UnknownError' ELSE {etype} END)")
    parts = " || chr(31) || ".join([t, _strip(f"coalesce({tool}, '')"), _strip(f"coalesce({agent}, '')"),
                                    _template(message)])
    return f"substr(sha1({parts}), 1, 16)"


def _jstr(doc: str, key: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string({doc}, '$.{key}') END)")


def _jnum(doc: str, key: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '$.{key}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({doc}, '$.{key}') AS DOUBLE) END)")


def _reject(run_id: str) -> str:
    return f"""CASE
      WHEN span_id IS NULL THEN 'missing_span_id'
      WHEN {run_id} IS NULL THEN 'missing_run_id'
      WHEN name IS NULL THEN 'missing_name'
      WHEN start_time IS NULL OR isnan(start_time) OR isinf(start_time) THEN 'missing_start_time'
      WHEN attrs_obj IS NULL THEN 'bad_attributes'
      WHEN error IS NOT NULL AND NOT coalesce(json_valid(error) AND json_type(error) IN ('OBJECT', 'NULL'), false)
        THEN 'bad_error'
      WHEN (input IS NOT NULL AND NOT json_valid(input)) OR (output IS NOT NULL AND NOT json_valid(output))
        THEN 'bad_payload'
    END"""


# Defaults, object check of attributes, orphan promotion and validation of every delivered event.
CHECKED_EVENTS_CTE = f"""
ev AS (
  SELECT *, coalesce(kind, 'span') AS kind_d, coalesce(status, 'ok') AS status_d,
         coalesce(attributes, '{{}}') AS attrs_d,
         (run_id IS NULL OR run_id = '') AS orphan
  FROM span_events
), ev2 AS (
  SELECT *, CASE WHEN json_valid(attrs_d) AND json_type(attrs_d) = 'OBJECT' THEN attrs_d END AS attrs_obj,
         CASE WHEN orphan THEN 'orphan-' || span_id ELSE run_id END AS run_id_p
  FROM ev
), checked AS (
  SELECT *, {_reject('run_id_p')} AS reject_reason, {_reject('run_id')} AS raw_reject_reason
  FROM ev2
)"""

# The span table: latest valid delivery per span_id with its hot fields and fingerprint.
SPAN_TABLE_CTE = f"""{CHECKED_EVENTS_CTE},
latest AS (
  SELECT * FROM checked WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY span_id ORDER BY received_at DESC, batch_id DESC, batch_pos DESC) = 1
), lifted AS (
  SELECT *, CASE WHEN error IS NOT NULL AND json_type(error) = 'OBJECT' AND len(json_keys(error)) > 0
                 THEN error END AS err,
         {_jstr('attrs_obj', 'agent')} AS attr_agent
  FROM latest
), spans AS (
  SELECT span_id, run_id_p AS run_id, CASE WHEN orphan THEN NULL ELSE parent_id END AS parent_id, name,
         CASE WHEN orphan THEN 'run' ELSE kind_d END AS kind, status_d AS status,
         to_timestamp(start_time) AS start_time, to_timestamp(end_time) AS end_time, duration_ms,
         coalesce({_jstr('attrs_obj', 'service')}, 'default') AS service,
         CASE WHEN orphan THEN coalesce(nullif(attr_agent, ''), name) ELSE attr_agent END AS agent,
         {_jstr('attrs_obj', 'tool')} AS tool, {_jstr('attrs_obj', 'model')} AS model,
         coalesce({_jnum('attrs_obj', 'cost_usd')}, 0.0) AS cost_usd,
         {_jstr('err', 'type')} AS error_type, {_jstr('err', 'message')} AS error_message,
         {_jstr('err', 'fingerprint')} AS client_fingerprint,
         attrs_d AS attributes, input, output, err AS error, otel_trace_id, otel_span_id, batch_service,
         CAST(to_timestamp(start_time) AS DATE) AS day
  FROM lifted
), span_table AS (
  SELECT * EXCLUDE (client_fingerprint),
         CASE WHEN error IS NOT NULL THEN coalesce(nullif(client_fingerprint, ''),
              {_fingerprint('error_type', 'tool', 'agent', 'error_message')}) END AS fingerprint
  FROM spans
)"""

INGEST_SPANS_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id, run_id, parent_id, name, kind, status, start_time, end_time, duration_ms, service, agent, tool,
       model, cost_usd, fingerprint, error_type, error_message, attributes, input, output, error, otel_trace_id,
       otel_span_id, batch_service, day
FROM span_table"""

VALIDATE_SPANS_SQL = f"""WITH {CHECKED_EVENTS_CTE}
SELECT batch_id, batch_pos, span_id, raw_reject_reason IS NULL AS valid, raw_reject_reason AS reject_reason
FROM checked"""

NORMALIZE_MESSAGES_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id, {_template('error_message')} AS template FROM span_table WHERE error IS NOT NULL"""

FINGERPRINT_ERRORS_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id, {_fingerprint('error_type', 'tool', 'agent', 'error_message')} AS computed, fingerprint
FROM span_table WHERE error IS NOT NULL"""

FILTER_ERRORS_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id, run_id, fingerprint, start_time FROM span_table
WHERE status = 'error' AND fingerprint IS NOT NULL"""

_GROUPS = """groups AS (
  SELECT fingerprint, count(*) AS count, min(start_time) AS first_seen, max(start_time) AS last_seen,
         arg_min(CASE WHEN error_type IS NULL OR error_type = '' THEN 'UnknownError' ELSE error_type END,
                 (start_time, span_id)) AS error_type,
         arg_min(coalesce(error_message, ''), (start_time, span_id)) AS sample_message,
         arg_min(struct_pack(t := tool), (start_time, span_id)).t AS tool,
         arg_min(struct_pack(a := agent), (start_time, span_id)).a AS agent,
         arg_min(run_id, (start_time, span_id)) AS sample_run_id,
         list_sort(list_distinct(list(agent) FILTER (WHERE agent IS NOT NULL AND agent <> ''))) AS affected_agents,
         list_sort(list_distinct(list(tool) FILTER (WHERE tool IS NOT NULL AND tool <> ''))) AS affected_tools
  FROM span_table WHERE status = 'error' AND fingerprint IS NOT NULL
  GROUP BY fingerprint
)"""

ERROR_GROUPS_SQL = f"""WITH {SPAN_TABLE_CTE}, {_GROUPS}
SELECT fingerprint, count, first_seen, last_seen, error_type, sample_message, tool, agent, sample_run_id
FROM groups"""

ERROR_GROUP_REACH_SQL = f"""WITH {SPAN_TABLE_CTE}, {_GROUPS}
SELECT fingerprint, coalesce(affected_agents, []) AS affected_agents, coalesce(affected_tools, []) AS affected_tools
FROM groups"""

ERROR_FEED_SQL = f"""WITH {SPAN_TABLE_CTE}, {_GROUPS}
SELECT CAST(row_number() OVER (ORDER BY last_seen DESC, fingerprint) - 1 AS INTEGER) AS position,
       fingerprint, count, first_seen, last_seen, error_type, sample_message, tool, agent, sample_run_id,
       coalesce(affected_agents, []) AS affected_agents, coalesce(affected_tools, []) AS affected_tools
FROM groups ORDER BY last_seen DESC, fingerprint LIMIT 50"""

ERROR_FEED_TOTALS_SQL = f"""WITH {SPAN_TABLE_CTE}, {_GROUPS},
page AS (SELECT * FROM groups ORDER BY last_seen DESC, fingerprint LIMIT 50)
SELECT CAST(count(*) AS BIGINT) AS groups, CAST(coalesce(sum(count), 0) AS BIGINT) AS failures FROM page"""

ERROR_GROUP_DAILY_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT fingerprint, CAST(start_time AS DATE) AS day, count(*) AS errors, count(DISTINCT run_id) AS runs
FROM span_table WHERE status = 'error' AND fingerprint IS NOT NULL GROUP BY ALL"""

PICK_ROOTS_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT run_id, arg_min(span_id, (kind <> 'run', start_time, span_id)) AS root_span_id,
       bool_or(kind = 'run') AS has_run_kind
FROM span_table GROUP BY run_id"""

RUN_ROLLUP_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT run_id, count(*) AS span_count, count(error) AS error_count,
       CAST(round(sum(CAST(cost_usd AS DECIMAL(38, 15))), 6) AS DOUBLE) AS cost_usd
FROM span_table GROUP BY run_id"""

FIRST_ERROR_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT run_id, arg_min(span_id, (start_time, span_id)) AS span_id,
       arg_min(error_type, (start_time, span_id)) AS error_type
FROM span_table WHERE error_type IS NOT NULL GROUP BY run_id"""


def _rate(errors: str, total: str) -> str:
    return (f"(CASE WHEN {total} = 0 THEN 0.0 ELSE CAST((20000 * {errors} + {total}) // (2 * {total}) AS DOUBLE)"
            f" / 10000 END)")


OVERVIEW_STATS_SQL = f"""WITH {SPAN_TABLE_CTE},
agg AS (
  SELECT count(*) FILTER (WHERE kind = 'run') AS total_runs,
         count(*) FILTER (WHERE kind = 'run' AND status = 'error') AS errors,
         avg(duration_ms) FILTER (WHERE kind = 'run') AS avg_ms,
         sum(CAST(cost_usd AS DECIMAL(38, 15))) AS cost
  FROM span_table
)
SELECT CAST(total_runs AS BIGINT) AS total_runs, 1 - {_rate('errors', 'total_runs')} AS success_rate,
       {_rate('errors', 'total_runs')} AS error_rate,
       coalesce(CAST(round(CAST(avg_ms AS DECIMAL(38, 10)), 2) AS DOUBLE), 0.0) AS avg_latency_ms,
       coalesce(CAST(round(cost, 6) AS DOUBLE), 0.0) AS total_cost_usd
FROM agg"""

DAILY_TREND_SQL = f"""WITH {SPAN_TABLE_CTE},
per AS (
  SELECT strftime(start_time, '%Y-%m-%d') AS date, count(*) AS runs,
         count(*) FILTER (WHERE status = 'error') AS errors
  FROM span_table
  WHERE kind = 'run' AND start_time >= TIMESTAMPTZ '2025-03-24 00:00:00+00'
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS position, date, runs, errors FROM per"""


def _top(where: str, key: str) -> str:
    return f"""WITH {SPAN_TABLE_CTE},
g AS (
  SELECT {key} AS name, count(*) AS total, count(*) FILTER (WHERE status = 'error') AS errors
  FROM span_table WHERE {where} GROUP BY {key}
), t AS (SELECT * FROM g WHERE errors > 0 ORDER BY errors DESC, name LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY errors DESC, name) - 1 AS INTEGER) AS position, name, total, errors,
       {_rate('errors', 'total')} AS error_rate
FROM t"""


TOP_FAILING_TOOLS_SQL = _top("kind = 'tool' AND tool IS NOT NULL", "tool")
TOP_FAILING_AGENTS_SQL = _top("kind = 'run' AND agent IS NOT NULL", "agent")

TOOL_FAILURE_DAILY_SQL = f"""WITH {SPAN_TABLE_CTE},
g AS (
  SELECT tool, CAST(start_time AS DATE) AS day, count(*) AS total, count(*) FILTER (WHERE status = 'error') AS errors
  FROM span_table WHERE kind = 'tool' AND tool IS NOT NULL GROUP BY ALL
)
SELECT tool, day, total, errors, {_rate('errors', 'total')} AS error_rate FROM g"""

SERVICE_HEALTH_SQL = f"""WITH {SPAN_TABLE_CTE},
cost AS (
  SELECT run_id, round(sum(CAST(cost_usd AS DECIMAL(38, 15))), 6) AS run_cost FROM span_table GROUP BY run_id
), g AS (
  SELECT r.service, count(*) AS runs, count(*) FILTER (WHERE r.status = 'error') AS errors,
         CAST(sum(coalesce(c.run_cost, 0)) AS DOUBLE) AS cost_usd
  FROM span_table r LEFT JOIN cost c USING (run_id) WHERE r.kind = 'run' GROUP BY r.service
)
SELECT service, runs, errors, {_rate('errors', 'runs')} AS error_rate, cost_usd FROM g"""

VALIDATE_RULES_SQL = r"""WITH p AS (
  SELECT *, regexp_matches(coalesce(condition, ''),
         '^[\t\n\x0b\x0c\r\x1c-\x1f ]*(\w+)[\t\n\x0b\x0c\r\x1c-\x1f ]*(>=|<=|>|<|==)[\t\n\x0b\x0c\r\x1c-\x1f ]*([0-9]*\.?[0-9]+)[\t\n\x0b\x0c\r\x1c-\x1f ]*$') AS ok,
         regexp_extract(coalesce(condition, ''),
         '^[\t\n\x0b\x0c\r\x1c-\x1f ]*(\w+)[\t\n\x0b\x0c\r\x1c-\x1f ]*(>=|<=|>|<|==)[\t\n\x0b\x0c\r\x1c-\x1f ]*([0-9]*\.?[0-9]+)[\t\n\x0b\x0c\r\x1c-\x1f ]*$',
         ['metric', 'op', 'num']) AS m
  FROM rule_requests
)
SELECT name, requested_at,
       CASE WHEN ok THEN m.metric END AS metric, CASE WHEN ok THEN m.op END AS comparator,
       CASE WHEN ok THEN TRY_CAST(m.num AS DOUBLE) END AS threshold,
       CASE WHEN NOT ok THEN 'bad_condition'
            WHEN m.metric NOT IN ('failure_rate', 'error_count', 'total') THEN 'unknown_metric'
            WHEN coalesce(channel, 'webhook') = 'webhook' AND coalesce(webhook_url, '') = '' THEN 'missing_webhook_url'
       END AS reject_reason
FROM p"""

_USAGE_CTE = """calls AS (
  SELECT * FROM llm_responses QUALIFY row_number() OVER (PARTITION BY span_id ORDER BY span_id) = 1
), usage AS (
  SELECT span_id, run_id, coalesce(model, 'unknown') AS model, start_time, latency_ms, error IS NOT NULL AS failed,
         error,
         CASE WHEN json_type(response, '$.usage.prompt_tokens') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(CAST(json_extract(response, '$.usage.prompt_tokens') AS DOUBLE) AS BIGINT) ELSE 0 END AS p,
         CASE WHEN json_type(response, '$.usage.completion_tokens') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(CAST(json_extract(response, '$.usage.completion_tokens') AS DOUBLE) AS BIGINT) ELSE 0 END AS c,
         CASE WHEN json_type(response, '$.usage.total_tokens') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(CAST(json_extract(response, '$.usage.total_tokens') AS DOUBLE) AS BIGINT) END AS t
  FROM calls
)"""

EXTRACT_LLM_USAGE_SQL = f"""WITH {_USAGE_CTE}
SELECT span_id, run_id, 'openai.' || model AS name, 'llm' AS kind,
       CASE WHEN failed THEN 'error' ELSE 'ok' END AS status, model, start_time,
       to_timestamp((epoch_us(start_time) + CAST(trunc(latency_ms * 1000) AS BIGINT)) / 1000000.0) AS end_time,
       CAST(round(CAST(latency_ms AS DECIMAL(38, 12)), 2) AS DOUBLE) AS latency_ms,
       CASE WHEN NOT failed THEN p END AS prompt_tokens, CASE WHEN NOT failed THEN c END AS completion_tokens,
       CASE WHEN NOT failed THEN coalesce(t, p + c) END AS total_tokens,
       CASE WHEN failed AND json_type(error, '$.type') = 'VARCHAR' THEN json_extract_string(error, '$.type') END
         AS error_type,
       CASE WHEN failed AND json_type(error, '$.message') = 'VARCHAR' THEN json_extract_string(error, '$.message') END
         AS error_message
FROM usage"""


def _price_sql(order: str) -> str:
    return f"""WITH {_USAGE_CTE},
ok AS (SELECT * FROM usage WHERE NOT failed),
matched AS (
  SELECT m.model, arg_min(pr, {order}) AS pr
  FROM (SELECT DISTINCT model FROM ok) m JOIN prices pr ON starts_with(m.model, pr.prefix)
  GROUP BY m.model
)
SELECT ok.span_id, ok.model, matched.pr.prefix AS matched_prefix, ok.p AS prompt_tokens,
       ok.c AS completion_tokens,
       CAST((ok.p * coalesce(matched.pr.prompt_nano_usd, 1000) + ok.c * coalesce(matched.pr.completion_nano_usd, 2000)
             + 500) // 1000 AS DOUBLE) / 1000000 AS cost_usd
FROM ok LEFT JOIN matched USING (model)"""


PRICE_LLM_CALLS_SQL = _price_sql("pr.priority")
PRICE_LLM_CALLS_LONGEST_SQL = _price_sql("(-length(pr.prefix), pr.priority)")


READ_SPAN_BATCHES_SQL = """SELECT batch_id, batch_pos, received_at, batch_service, span_id, run_id, parent_id, name,
       coalesce(kind, 'span') AS kind, coalesce(status, 'ok') AS status, start_time, end_time, duration_ms,
       coalesce(attributes, '{}') AS attributes, input, output, error, otel_trace_id, otel_span_id
FROM span_events"""

PROMOTE_ORPHANS_SQL = f"""WITH ev AS (
  SELECT *, (run_id IS NULL OR run_id = '') AS orphan,
         CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT' THEN attributes END AS attrs_obj
  FROM span_events
)
SELECT batch_id, batch_pos, span_id, CASE WHEN orphan THEN 'orphan-' || span_id ELSE run_id END AS run_id,
       CASE WHEN orphan THEN NULL ELSE parent_id END AS parent_id,
       CASE WHEN orphan THEN 'run' ELSE kind END AS kind,
       CASE WHEN orphan THEN coalesce(nullif({_jstr('attrs_obj', 'agent')}, ''), name)
            ELSE {_jstr('attrs_obj', 'agent')} END AS agent,
       orphan AS promoted
FROM ev"""

FLATTEN_SPANS_SQL = f"""WITH {CHECKED_EVENTS_CTE}, lifted AS (
  SELECT *, CASE WHEN error IS NOT NULL AND json_type(error) = 'OBJECT' AND len(json_keys(error)) > 0
                 THEN error END AS err
  FROM checked WHERE raw_reject_reason IS NULL
), f AS (
  SELECT batch_id, batch_pos, span_id, coalesce({_jstr('attrs_obj', 'service')}, 'default') AS service,
         {_jstr('attrs_obj', 'agent')} AS agent, {_jstr('attrs_obj', 'tool')} AS tool,
         {_jstr('attrs_obj', 'model')} AS model, coalesce({_jnum('attrs_obj', 'cost_usd')}, 0.0) AS cost_usd,
         {_jstr('err', 'type')} AS error_type, {_jstr('err', 'message')} AS error_message,
         {_jstr('err', 'fingerprint')} AS client_fingerprint, err,
         to_timestamp(start_time) AS start_time, to_timestamp(end_time) AS end_time,
         CAST(to_timestamp(start_time) AS DATE) AS day
  FROM lifted
)
SELECT batch_id, batch_pos, span_id, service, agent, tool, model, cost_usd, error_type, error_message,
       CASE WHEN err IS NOT NULL THEN coalesce(nullif(client_fingerprint, ''),
            {_fingerprint('error_type', 'tool', 'agent', 'error_message')}) END AS fingerprint,
       start_time, end_time, day
FROM f"""

UPSERT_SPANS_SQL = f"""WITH {CHECKED_EVENTS_CTE}
SELECT span_id, batch_id, batch_pos, received_at, run_id, status_d AS status, end_time, duration_ms, error
FROM checked WHERE raw_reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY span_id ORDER BY received_at DESC, batch_id DESC, batch_pos DESC) = 1"""

_ROLLUP = """rollup AS (
  SELECT run_id, count(*) AS span_count, count(error) AS error_count,
         CAST(round(sum(CAST(cost_usd AS DECIMAL(38, 15))), 6) AS DOUBLE) AS cost_usd,
         arg_min(error_type, (start_time, span_id)) FILTER (WHERE error_type IS NOT NULL) AS first_type
  FROM span_table GROUP BY run_id
), summaries AS (
  SELECT r.span_id AS root_span_id, r.run_id,
         CASE WHEN r.agent IS NULL OR r.agent = '' THEN 'unknown' ELSE r.agent END AS agent,
         CASE WHEN r.service IS NULL OR r.service = '' THEN 'default' ELSE r.service END AS service,
         CASE WHEN r.status IS NULL OR r.status = '' THEN 'ok' ELSE r.status END AS status,
         r.start_time, r.end_time, r.duration_ms, r.input AS task,
         coalesce(u.span_count, 0) AS span_count, coalesce(u.error_count, 0) AS error_count,
         coalesce(u.cost_usd, 0.0) AS cost_usd, coalesce(r.error_type, u.first_type) AS error_type
  FROM span_table r LEFT JOIN rollup u USING (run_id) WHERE r.kind = 'run'
)"""

RUN_SUMMARIES_SQL = f"""WITH {SPAN_TABLE_CTE}, {_ROLLUP}
SELECT * FROM summaries"""

LIST_RUNS_SQL = f"""WITH {SPAN_TABLE_CTE}, {_ROLLUP}
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, root_span_id) - 1 AS BIGINT) AS position, *
FROM summaries ORDER BY start_time DESC, root_span_id LIMIT 50"""

AGENT_DAILY_RUNS_SQL = f"""WITH {SPAN_TABLE_CTE}, {_ROLLUP}
SELECT agent, CAST(start_time AS DATE) AS day, count(*) AS runs, count(*) FILTER (WHERE status = 'error') AS failed,
       CAST(sum(CAST(cost_usd AS DECIMAL(38, 15))) AS DOUBLE) AS cost_usd, avg(duration_ms) AS avg_duration_ms
FROM summaries GROUP BY ALL"""

FILTER_RUNS_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id AS root_span_id, run_id, start_time FROM span_table WHERE kind = 'run'"""

RUN_SPANS_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY start_time, span_id) - 1 AS INTEGER) AS position,
       span_id, parent_id, name, kind, status, start_time, end_time, duration_ms
FROM span_table"""

RUN_DETAILS_SQL = f"""WITH {SPAN_TABLE_CTE}, agg AS (
  SELECT run_id, arg_min(span_id, (kind <> 'run', start_time, span_id)) AS root_span_id,
         count(*) AS span_count, count(error) AS error_count,
         CAST(round(sum(CAST(cost_usd AS DECIMAL(38, 15))), 6) AS DOUBLE) AS cost_usd,
         bool_or(status = 'error') AS failed,
         arg_min(struct_pack(t := error_type), (start_time, span_id)) FILTER (WHERE error IS NOT NULL) AS first_err
  FROM span_table GROUP BY run_id
)
SELECT a.run_id, a.root_span_id, coalesce(r.agent, 'unknown') AS agent, r.service,
       CASE WHEN a.failed THEN 'error' ELSE r.status END AS status, r.start_time, r.end_time, r.duration_ms,
       r.input AS task, a.span_count, a.error_count, a.cost_usd, a.first_err.t AS error_type,
       CAST(CASE WHEN json_type(r.attributes, '$.thoughts') = 'ARRAY'
                 THEN json_array_length(r.attributes, '$.thoughts') ELSE 0 END AS INTEGER) AS thought_count
FROM agg a JOIN span_table r ON r.span_id = a.root_span_id"""

TRACE_TIMELINE_SQL = f"""WITH {SPAN_TABLE_CTE}, s AS (
  SELECT span_id, run_id, start_time, epoch_us(start_time) AS su, epoch_us(coalesce(end_time, start_time)) AS eu
  FROM span_table
), r AS (
  SELECT *, min(su) OVER (PARTITION BY run_id) AS t0, max(eu) OVER (PARTITION BY run_id) AS tmax,
         row_number() OVER (PARTITION BY run_id ORDER BY start_time, span_id) - 1 AS pos
  FROM s
), t AS (SELECT *, greatest(tmax - t0, 1000) AS total FROM r)
SELECT span_id, run_id, CAST(pos AS INTEGER) AS position,
       CAST((20000 * (su - t0) + total) // (2 * total) AS DOUBLE) / 100 AS left_pct,
       CASE WHEN eu >= su THEN greatest(CAST((20000 * (eu - su) + total) // (2 * total) AS DOUBLE) / 100, 1.5)
            ELSE 1.5 END AS width_pct
FROM t"""

INHERIT_RUN_CONTEXT_SQL = f"""WITH {SPAN_TABLE_CTE}, roots AS (
  SELECT run_id, arg_min(span_id, (start_time, span_id)) AS root_id,
         arg_min(struct_pack(a := agent), (start_time, span_id)).a AS root_agent
  FROM span_table WHERE kind = 'run' GROUP BY run_id
)
SELECT s.span_id, s.run_id,
       CASE WHEN r.root_id IS NOT NULL AND s.span_id <> r.root_id AND s.parent_id IS NULL THEN r.root_id
            ELSE s.parent_id END AS parent_id,
       CASE WHEN r.root_id IS NOT NULL AND s.span_id <> r.root_id AND (s.agent IS NULL OR s.agent = '')
            THEN r.root_agent ELSE s.agent END AS agent,
       s.service
FROM span_table s LEFT JOIN roots r USING (run_id)"""

PROPAGATE_FAILURE_SQL = f"""WITH {SPAN_TABLE_CTE}, roots AS (
  SELECT run_id, arg_min(span_id, (start_time, span_id)) AS root_id FROM span_table WHERE kind = 'run' GROUP BY run_id
), failed AS (
  SELECT s.run_id, bool_or(s.status = 'error') AS other_failed
  FROM span_table s JOIN roots r USING (run_id) WHERE s.span_id <> r.root_id GROUP BY s.run_id
)
SELECT s.span_id, s.run_id,
       CASE WHEN s.span_id = r.root_id AND coalesce(f.other_failed, false) THEN 'error' ELSE s.status END AS status,
       CASE WHEN s.span_id = r.root_id AND coalesce(f.other_failed, false) THEN NULL ELSE s.error END AS error
FROM span_table s LEFT JOIN roots r USING (run_id) LEFT JOIN failed f USING (run_id)"""

DERIVE_DURATIONS_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id, coalesce(duration_ms, (epoch_us(end_time) - epoch_us(start_time)) / 1000.0) AS duration_ms,
       duration_ms IS NULL AND end_time IS NOT NULL AS derived
FROM span_table"""

_FRAME = 'File "([^"\\n]*)", line ([0-9]+), in ([^\\n]*)'

LOCATE_FAILURES_SQL = f"""WITH {SPAN_TABLE_CTE}, e AS (
  SELECT span_id, name, {_jstr('error', 'failed_at')} AS given,
         regexp_extract_all(coalesce({_jstr('error', 'traceback')}, ''), {_lit(_FRAME)}) AS frames
  FROM span_table WHERE error IS NOT NULL
), l AS (SELECT *, CASE WHEN len(frames) > 0 THEN frames[len(frames)] END AS last FROM e)
SELECT span_id, coalesce(nullif(given, ''),
       CASE WHEN last IS NOT NULL THEN regexp_extract(last, {_lit(_FRAME)}, 3) || ' (' ||
            regexp_extract(last, {_lit(_FRAME)}, 1) || ':' || regexp_extract(last, {_lit(_FRAME)}, 2) || ')' END,
       name) AS failed_at
FROM l"""

TAIL_SAMPLE_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id, run_id FROM span_table"""

NEW_ERROR_GROUPS_SQL = f"""WITH {SPAN_TABLE_CTE}, {_GROUPS}, w AS (
  SELECT fingerprint, count(*) AS n FROM span_table
  WHERE status = 'error' AND fingerprint IS NOT NULL
    AND start_time BETWEEN TIMESTAMPTZ '2025-03-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00'
  GROUP BY fingerprint
)
SELECT g.fingerprint, g.first_seen, g.error_type, g.tool, g.agent, coalesce(w.n, 0) AS count_in_window, g.count
FROM groups g LEFT JOIN w USING (fingerprint)
WHERE g.first_seen BETWEEN TIMESTAMPTZ '2025-03-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 00:00:00+00'"""

DAILY_MODEL_COST_SQL = f"""WITH {_USAGE_CTE},
ok AS (SELECT * FROM usage WHERE NOT failed),
matched AS (
  SELECT m.model, arg_min(pr, pr.priority) AS pr
  FROM (SELECT DISTINCT model FROM ok) m JOIN prices pr ON starts_with(m.model, pr.prefix) GROUP BY m.model
), priced AS (
  SELECT ok.*, (ok.p * coalesce(matched.pr.prompt_nano_usd, 1000) + ok.c * coalesce(matched.pr.completion_nano_usd, 2000)
               + 500) // 1000 AS micro
  FROM ok LEFT JOIN matched USING (model)
)
SELECT CAST(start_time AS DATE) AS day, model, count(*) AS calls, CAST(sum(p) AS BIGINT) AS prompt_tokens,
       CAST(sum(c) AS BIGINT) AS completion_tokens, CAST(sum(micro) AS DOUBLE) / 1000000 AS cost_usd
FROM priced GROUP BY ALL"""

_RULES_CTE = r"""req AS (
  SELECT *, regexp_extract(coalesce(condition, ''),
         '^[\t\n\x0b\x0c\r\x1c-\x1f ]*(\w+)[\t\n\x0b\x0c\r\x1c-\x1f ]*(>=|<=|>|<|==)[\t\n\x0b\x0c\r\x1c-\x1f ]*([0-9]*\.?[0-9]+)[\t\n\x0b\x0c\r\x1c-\x1f ]*$',
         ['metric', 'op', 'num']) AS m
  FROM rule_requests
), rules AS (
  SELECT name, requested_at AS created_at, m.metric AS metric, m.op AS comparator, CAST(m.num AS DOUBLE) AS threshold,
         scope.tool AS scope_tool, scope.agent AS scope_agent, coalesce(window_minutes, 60) AS window_minutes,
         coalesce(enabled, true) AS enabled
  FROM req
  WHERE m.metric IN ('failure_rate', 'error_count', 'total')
    AND NOT (coalesce(channel, 'webhook') = 'webhook' AND coalesce(webhook_url, '') = '')
)"""

SCOPE_METRICS_SQL = f"""WITH {SPAN_TABLE_CTE}, {_RULES_CTE}, counted AS (
  SELECT r.name, r.created_at, count(s.span_id) AS total, count(s.span_id) FILTER (WHERE s.status = 'error') AS errors
  FROM rules r LEFT JOIN span_table s ON
    (CASE WHEN coalesce(r.scope_tool, '') <> '' THEN s.kind = 'tool' AND s.tool = r.scope_tool
          WHEN coalesce(r.scope_agent, '') <> '' THEN s.kind = 'run' AND s.agent = r.scope_agent
          ELSE s.kind = 'run' END)
    AND epoch_us(s.start_time) >= epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - CAST(r.window_minutes AS BIGINT) * 60000000
  GROUP BY r.name, r.created_at
)
SELECT name, created_at, CAST(total AS DOUBLE) AS total, CAST(errors AS DOUBLE) AS errors,
       {_rate('errors', 'total')} AS failure_rate
FROM counted"""


FINGERPRINT_DRIFT_SQL = f"""WITH {SPAN_TABLE_CTE}, f AS (
  SELECT span_id, error_type, tool, agent, {_jstr('error', 'fingerprint')} AS client,
         {_fingerprint('error_type', 'tool', 'agent', 'error_message')} AS computed
  FROM span_table WHERE error IS NOT NULL
)
SELECT span_id, error_type, tool, agent, client, computed FROM f
WHERE client IS NOT NULL AND client <> '' AND client <> computed"""

WRITE_SPAN_TABLE_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id, run_id, day, start_time, service, agent, status FROM span_table"""

IMPORT_LLM_RESPONSES_SQL = f"""WITH {SPAN_TABLE_CTE}, {_USAGE_CTE},
ok AS (SELECT * FROM usage WHERE NOT failed),
matched AS (
  SELECT m.model, arg_min(pr, pr.priority) AS pr
  FROM (SELECT DISTINCT model FROM ok) m JOIN prices pr ON starts_with(m.model, pr.prefix) GROUP BY m.model
), cost AS (
  SELECT ok.span_id, CAST((ok.p * coalesce(matched.pr.prompt_nano_usd, 1000)
         + ok.c * coalesce(matched.pr.completion_nano_usd, 2000) + 500) // 1000 AS DOUBLE) / 1000000 AS cost_usd
  FROM ok LEFT JOIN matched USING (model)
), roots AS (
  SELECT run_id, arg_min(span_id, (start_time, span_id)) AS root_id,
         arg_min(struct_pack(a := agent), (start_time, span_id)).a AS root_agent
  FROM span_table WHERE kind = 'run' GROUP BY run_id
), u AS (
  SELECT u.*, r.root_id, r.root_agent, c.cost_usd AS priced,
         CASE WHEN u.failed AND json_type(u.error, '$.type') = 'VARCHAR' THEN json_extract_string(u.error, '$.type') END
           AS error_type,
         CASE WHEN u.failed AND json_type(u.error, '$.message') = 'VARCHAR'
              THEN json_extract_string(u.error, '$.message') END AS error_message
  FROM usage u LEFT JOIN roots r USING (run_id) LEFT JOIN cost c USING (span_id)
)
SELECT span_id, run_id, root_id AS parent_id, 'openai.' || model AS name, 'llm' AS kind,
       CASE WHEN failed THEN 'error' ELSE 'ok' END AS status, start_time,
       to_timestamp((epoch_us(start_time) + CAST(trunc(latency_ms * 1000) AS BIGINT)) / 1000000.0) AS end_time,
       CAST(round(CAST(latency_ms AS DECIMAL(38, 12)), 2) AS DOUBLE) AS duration_ms, model, root_agent AS agent,
       'default' AS service, CASE WHEN failed THEN 0.0 ELSE coalesce(priced, 0.0) END AS cost_usd,
       error_type, error_message,
       CASE WHEN failed THEN {_fingerprint('error_type', 'NULL', 'root_agent', 'error_message')} END AS fingerprint
FROM u"""

EXPLODE_THOUGHTS_SQL = f"""WITH {SPAN_TABLE_CTE}, roots AS (
  SELECT run_id, arg_min(span_id, (kind <> 'run', start_time, span_id)) AS root_id FROM span_table GROUP BY run_id
), arr AS (
  SELECT r.run_id, json_extract(s.attributes, '$.thoughts') AS t
  FROM roots r JOIN span_table s ON s.span_id = r.root_id
  WHERE json_type(s.attributes, '$.thoughts') = 'ARRAY'
), items AS (
  SELECT run_id, CAST(i - 1 AS INTEGER) AS position, json_extract(t, '$[' || (i - 1) || ']') AS item
  FROM arr, range(1, CAST(json_array_length(t) AS BIGINT) + 1) AS g(i)
)
SELECT run_id, position, {_jstr('item', 'thought')} AS thought, {_jstr('item', 'action')} AS action,
       {_jstr('item', 'observation')} AS observation
FROM items"""


EVALUATE_RULES_SQL = f"""WITH {SPAN_TABLE_CTE}, {_RULES_CTE}, live AS (
  SELECT * FROM rules WHERE enabled AND created_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
), counted AS (
  SELECT r.name, r.created_at, count(s.span_id) AS total, count(s.span_id) FILTER (WHERE s.status = 'error') AS errors
  FROM live r LEFT JOIN span_table s ON
    (CASE WHEN coalesce(r.scope_tool, '') <> '' THEN s.kind = 'tool' AND s.tool = r.scope_tool
          WHEN coalesce(r.scope_agent, '') <> '' THEN s.kind = 'run' AND s.agent = r.scope_agent
          ELSE s.kind = 'run' END)
    AND epoch_us(s.start_time) >= epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - CAST(r.window_minutes AS BIGINT) * 60000000
  GROUP BY r.name, r.created_at
), valued AS (
  SELECT l.*, CASE l.metric WHEN 'failure_rate' THEN {_rate('c.errors', 'c.total')}
                            WHEN 'error_count' THEN CAST(c.errors AS DOUBLE)
                            ELSE CAST(c.total AS DOUBLE) END AS value
  FROM live l JOIN counted c USING (name, created_at)
)
SELECT name, created_at, TIMESTAMPTZ '2025-03-31 00:00:00+00' AS fired_at, value,
       'Alert ' || chr(39) || name || chr(39) || ': ' || metric || ' = ' || CAST(value AS VARCHAR) || ' '
       || comparator || ' ' || CAST(threshold AS VARCHAR) || ' over ' || CAST(window_minutes AS VARCHAR) || 'm'
       || CASE WHEN coalesce(scope_tool, '') <> '' THEN ' [tool=' || scope_tool || ']' ELSE '' END
       || CASE WHEN coalesce(scope_agent, '') <> '' THEN ' [agent=' || scope_agent || ']' ELSE '' END AS message
FROM valued
WHERE CASE comparator WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
                      WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold ELSE value = threshold END"""

COLLECT_THOUGHTS_SQL = f"""WITH {SPAN_TABLE_CTE}, roots AS (
  SELECT run_id, arg_min(span_id, (start_time, span_id)) AS root_span_id FROM span_table WHERE kind = 'run'
  GROUP BY run_id
), steps AS (SELECT DISTINCT * FROM thought_steps)
SELECT r.run_id, r.root_span_id,
       list(struct_pack(step := s.step, thought := s.thought, action := s.action, observation := s.observation)
            ORDER BY s.step NULLS FIRST, s.thought NULLS FIRST, s.action NULLS FIRST, s.observation NULLS FIRST)
         AS thoughts
FROM steps s JOIN roots r USING (run_id)
GROUP BY r.run_id, r.root_span_id"""


PAIR_CALLBACKS_SQL = """WITH rows AS (
  SELECT * FROM callbacks QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), paired AS (
  SELECT *, lag(phase) OVER w AS open_phase, lag(seq) OVER w AS open_seq, lag(run_id) OVER w AS open_run,
         lag(kind) OVER w AS open_kind, lag(ts) OVER w AS open_ts, lag(name) OVER w AS open_name
  FROM rows WINDOW w AS (PARTITION BY callback_id ORDER BY seq)
)
SELECT callback_id, open_seq AS start_seq, seq AS end_seq, open_run AS run_id, open_kind AS kind,
       CASE WHEN open_kind = 'llm' THEN 'langchain.' || coalesce(open_name, 'llm') ELSE coalesce(open_name, 'tool') END
         AS name,
       CASE WHEN phase = 'error' THEN 'error' ELSE 'ok' END AS status, open_ts AS start_time, ts AS end_time,
       CASE WHEN phase <> 'error' THEN substr(CASE WHEN json_type(payload, '$.output') = 'VARCHAR'
            THEN json_extract_string(payload, '$.output')
            WHEN json_type(payload, '$.output') <> 'NULL' THEN CAST(json_extract(payload, '$.output') AS VARCHAR) END,
            1, 2000) END AS output,
       CASE WHEN phase <> 'error' AND json_type(payload, '$.token_usage') <> 'NULL'
            THEN CAST(json_extract(payload, '$.token_usage') AS VARCHAR) END AS token_usage,
       CASE WHEN phase = 'error' AND json_type(payload, '$.type') = 'VARCHAR' THEN json_extract_string(payload, '$.type') END
         AS error_type,
       CASE WHEN phase = 'error' AND json_type(payload, '$.message') = 'VARCHAR'
            THEN json_extract_string(payload, '$.message') END AS error_message
FROM paired WHERE phase IN ('end', 'error') AND open_phase = 'start'"""


def _cap(col: str) -> str:
    value = f"json_extract_string({col}, '$')"
    return (f"CASE WHEN json_type({col}) = 'VARCHAR' AND length({value}) > 8192 "
            f"THEN CAST(to_json(substr({value}, 1, 8192) || '...<truncated ' || CAST(length({value}) - 8192 AS VARCHAR)"
            f" || ' chars>') AS VARCHAR) ELSE {col} END")


def _was_cut(col: str) -> str:
    return f"coalesce(json_type({col}) = 'VARCHAR' AND length(json_extract_string({col}, '$')) > 8192, false)"


CAP_PAYLOADS_SQL = f"""WITH {SPAN_TABLE_CTE}
SELECT span_id, {_cap('input')} AS input, {_cap('output')} AS output, {_was_cut('input')} AS input_cut,
       {_was_cut('output')} AS output_cut
FROM span_table"""

ENRICH_SPANS_SQL = f"""WITH {SPAN_TABLE_CTE}, roots AS (
  SELECT run_id, arg_min(span_id, (start_time, span_id)) AS root_id,
         arg_min(struct_pack(a := agent), (start_time, span_id)).a AS root_agent
  FROM span_table WHERE kind = 'run' GROUP BY run_id
), failed AS (
  SELECT s.run_id, bool_or(s.status = 'error') AS other_failed
  FROM span_table s JOIN roots r USING (run_id) WHERE s.span_id <> r.root_id GROUP BY s.run_id
), e AS (
  SELECT s.*, r.root_id,
         CASE WHEN r.root_id IS NOT NULL AND s.span_id <> r.root_id AND s.parent_id IS NULL THEN r.root_id
              ELSE s.parent_id END AS parent2,
         CASE WHEN r.root_id IS NOT NULL AND s.span_id <> r.root_id AND (s.agent IS NULL OR s.agent = '')
              THEN r.root_agent ELSE s.agent END AS agent2,
         (s.span_id = r.root_id AND coalesce(f.other_failed, false)) AS hit
  FROM span_table s LEFT JOIN roots r USING (run_id) LEFT JOIN failed f USING (run_id)
), e2 AS (
  SELECT *, CASE WHEN hit THEN 'error' ELSE status END AS status2, CASE WHEN hit THEN NULL ELSE error END AS error2
  FROM e
), loc AS (
  SELECT *, {_jstr('error2', 'failed_at')} AS given,
         regexp_extract_all(coalesce({_jstr('error2', 'traceback')}, ''), {_lit(_FRAME)}) AS frames
  FROM e2
)
SELECT span_id, run_id, parent2 AS parent_id, agent2 AS agent, status2 AS status,
       coalesce(duration_ms, (epoch_us(end_time) - epoch_us(start_time)) / 1000.0) AS duration_ms,
       CASE WHEN error2 IS NOT NULL THEN coalesce(nullif(given, ''),
            CASE WHEN len(frames) > 0 THEN regexp_extract(frames[len(frames)], {_lit(_FRAME)}, 3) || ' (' ||
                 regexp_extract(frames[len(frames)], {_lit(_FRAME)}, 1) || ':' ||
                 regexp_extract(frames[len(frames)], {_lit(_FRAME)}, 2) || ')' END, name) END AS failed_at,
       {_cap('input')} AS input, {_cap('output')} AS output,
       CASE WHEN error2 IS NOT NULL THEN coalesce(nullif({_jstr('error2', 'fingerprint')}, ''),
            {_fingerprint('error_type', 'tool', 'agent2', 'error_message')}) END AS fingerprint
FROM loc"""


MODEL_FAILURE_DAILY_SQL = f"""WITH {SPAN_TABLE_CTE}, g AS (
  SELECT model, CAST(start_time AS DATE) AS day, count(*) AS calls,
         count(*) FILTER (WHERE status = 'error') AS failures
  FROM span_table WHERE kind = 'llm' AND model IS NOT NULL GROUP BY ALL
)
SELECT model, day, calls, failures, {_rate('failures', 'calls')} AS failure_rate FROM g"""

ERROR_GROUP_SPIKES_SQL = f"""WITH {SPAN_TABLE_CTE}, d AS (
  SELECT fingerprint, CAST(start_time AS DATE) AS day, count(*) AS errors
  FROM span_table WHERE status = 'error' AND fingerprint IS NOT NULL GROUP BY ALL
), t AS (
  SELECT a.fingerprint, a.day, a.errors, CAST(coalesce(sum(b.errors), 0) AS BIGINT) AS trailing_errors
  FROM d a LEFT JOIN d b ON a.fingerprint = b.fingerprint AND b.day >= a.day - 7 AND b.day < a.day
  GROUP BY a.fingerprint, a.day, a.errors
)
SELECT fingerprint, day, errors, trailing_errors, trailing_errors / 7.0 AS trailing_mean
FROM t WHERE errors * 7 >= 3.0 * trailing_errors AND errors >= 3"""


SLOWEST_RUNS_SQL = f"""WITH {SPAN_TABLE_CTE}, {_ROLLUP}, r AS (
  SELECT CASE WHEN agent IS NULL OR agent = '' THEN 'unknown' ELSE agent END AS agent, span_id AS root_span_id,
         run_id, start_time, duration_ms
  FROM span_table WHERE kind = 'run' AND duration_ms IS NOT NULL
), t AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY agent ORDER BY duration_ms DESC, root_span_id) - 1 AS INTEGER)
         AS position
  FROM r
)
SELECT t.agent, t.position, t.root_span_id, t.run_id, t.start_time, t.duration_ms, u.span_count, u.error_count,
       u.cost_usd
FROM t LEFT JOIN rollup u USING (run_id) WHERE t.position < 5"""


RETRY_STORMS_SQL = f"""WITH {SPAN_TABLE_CTE}, g AS (
  SELECT run_id, tool, to_timestamp(floor(epoch_us(start_time) / 600000000) * 600) AS window_start,
         count(*) AS failures, min(start_time) AS first_failure, max(start_time) AS last_failure
  FROM span_table WHERE kind = 'tool' AND status = 'error' AND tool IS NOT NULL
  GROUP BY ALL
)
SELECT run_id, tool, window_start, failures, first_failure, last_failure FROM g WHERE failures >= 3"""


RUN_CRITICAL_PATH_SQL = f"""WITH RECURSIVE {SPAN_TABLE_CTE}, target AS (
  SELECT run_id, arg_min(span_id, (-epoch_us(coalesce(end_time, start_time)), span_id)) AS span_id
  FROM span_table GROUP BY run_id
), walk(run_id, span_id, level, path) AS (
  SELECT run_id, span_id, 0, [span_id] FROM target
  UNION ALL
  SELECT w.run_id, s.parent_id, w.level + 1, list_append(w.path, s.parent_id)
  FROM walk w
  JOIN span_table s ON s.run_id = w.run_id AND s.span_id = w.span_id
  JOIN span_table p ON p.run_id = w.run_id AND p.span_id = s.parent_id
  WHERE s.parent_id <> s.span_id AND NOT list_contains(w.path, s.parent_id)
)
SELECT w.run_id, CAST(max(w.level) OVER (PARTITION BY w.run_id) - w.level AS INTEGER) AS position, w.span_id,
       d.name, d.kind, d.status, d.start_time, d.end_time, d.duration_ms
FROM walk w JOIN span_table d ON d.run_id = w.run_id AND d.span_id = w.span_id"""


TRACE_DEPTHS_SQL = f"""WITH RECURSIVE {SPAN_TABLE_CTE}, walk(start_id, run_id, cur, steps, path, cyc) AS (
  SELECT span_id, run_id, span_id, 0, [span_id], false FROM span_table
  UNION ALL
  SELECT w.start_id, w.run_id, s.parent_id, w.steps + 1, list_append(w.path, s.parent_id),
         list_contains(w.path, s.parent_id)
  FROM walk w
  JOIN span_table s ON s.run_id = w.run_id AND s.span_id = w.cur
  JOIN span_table p ON p.run_id = w.run_id AND p.span_id = s.parent_id
  WHERE NOT w.cyc AND s.parent_id <> s.span_id
)
SELECT start_id AS span_id, run_id,
       CASE WHEN bool_or(cyc) THEN NULL ELSE CAST(max(steps) AS INTEGER) END AS depth,
       CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, steps) END AS top_span_id
FROM walk GROUP BY start_id, run_id"""


REPLAY_ALERTS_SQL = f"""WITH RECURSIVE {SPAN_TABLE_CTE}, {_RULES_CTE}, live AS (
  SELECT *, CAST(window_minutes AS BIGINT) * 60000000 AS w FROM rules WHERE enabled
), times AS (SELECT DISTINCT epoch_us(as_of) AS t FROM evaluation_times),
grid AS (
  SELECT l.*, tm.t FROM live l JOIN times tm ON tm.t >= epoch_us(l.created_at)
), scoped AS (
  SELECT g.name, g.created_at, g.t, count(s.span_id) AS total,
         count(s.span_id) FILTER (WHERE s.status = 'error') AS errors
  FROM grid g LEFT JOIN span_table s ON
    (CASE WHEN coalesce(g.scope_tool, '') <> '' THEN s.kind = 'tool' AND s.tool = g.scope_tool
          WHEN coalesce(g.scope_agent, '') <> '' THEN s.kind = 'run' AND s.agent = g.scope_agent
          ELSE s.kind = 'run' END)
    AND epoch_us(s.start_time) >= g.t - g.w AND epoch_us(s.start_time) <= g.t
  GROUP BY g.name, g.created_at, g.t
), valued AS (
  SELECT g.*, CASE g.metric WHEN 'failure_rate' THEN {_rate('c.errors', 'c.total')}
                            WHEN 'error_count' THEN CAST(c.errors AS DOUBLE)
                            ELSE CAST(c.total AS DOUBLE) END AS value
  FROM grid g JOIN scoped c USING (name, created_at, t)
), breaches AS (
  SELECT *, row_number() OVER (PARTITION BY name, created_at ORDER BY t) AS rn
  FROM valued
  WHERE CASE comparator WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
                        WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold ELSE value = threshold END
), chain(name, created_at, rn, t, last, fired) AS (
  SELECT name, created_at, rn, t, t, true FROM breaches WHERE rn = 1
  UNION ALL
  SELECT b.name, b.created_at, b.rn, b.t, CASE WHEN c.last < b.t - b.w THEN b.t ELSE c.last END, c.last < b.t - b.w
  FROM chain c JOIN breaches b ON b.name = c.name AND b.created_at = c.created_at AND b.rn = c.rn + 1
)
SELECT b.name, b.created_at, make_timestamptz(b.t) AS fired_at, b.value,
       'Alert ' || chr(39) || b.name || chr(39) || ': ' || b.metric || ' = ' || CAST(b.value AS VARCHAR) || ' '
       || b.comparator || ' ' || CAST(b.threshold AS VARCHAR) || ' over ' || CAST(b.window_minutes AS VARCHAR) || 'm'
       || CASE WHEN coalesce(b.scope_tool, '') <> '' THEN ' [tool=' || b.scope_tool || ']' ELSE '' END
       || CASE WHEN coalesce(b.scope_agent, '') <> '' THEN ' [agent=' || b.scope_agent || ']' ELSE '' END AS message
FROM chain c JOIN breaches b USING (name, created_at, rn) WHERE c.fired"""


RECENT_FIRINGS_SQL = f"""WITH fired AS ({REPLAY_ALERTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY fired_at DESC, name, created_at) - 1 AS INTEGER) AS position,
       name, created_at, fired_at, value, message
FROM fired ORDER BY fired_at DESC, name, created_at LIMIT 50"""


_RULE_ID = ("substr(sha256(concat_ws(chr(31), " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in
    ["name", "epoch_us(requested_at)", "condition", "scope.tool", "scope.agent", "window_minutes", "channel",
     "webhook_url", "enabled"]) + ")), 1, 32)")

REGISTER_RULES_SQL = f"""WITH {_RULES_CTE}, r AS (
  SELECT {_RULE_ID} AS id, name, condition, scope.tool AS scope_tool, scope.agent AS scope_agent,
         coalesce(window_minutes, 60) AS window_minutes, coalesce(channel, 'webhook') AS channel, webhook_url,
         coalesce(enabled, true) AS enabled, requested_at AS created_at
  FROM req
  WHERE m.metric IN ('failure_rate', 'error_count', 'total')
    AND NOT (coalesce(channel, 'webhook') = 'webhook' AND coalesce(webhook_url, '') = '')
)
SELECT * FROM r"""

LIST_RULES_SQL = f"""WITH registered AS ({REGISTER_RULES_SQL})
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, name) - 1 AS INTEGER) AS position, id, name, condition,
       struct_pack(tool := scope_tool, agent := scope_agent) AS scope, window_minutes, channel, webhook_url, enabled,
       created_at
FROM registered"""

RECORD_FIRINGS_SQL = f"""WITH registered AS ({REGISTER_RULES_SQL}), fired AS ({EVALUATE_RULES_SQL})
SELECT substr(sha256(r.id || chr(31) || CAST(epoch_us(f.fired_at) AS VARCHAR)), 1, 32) AS id, r.id AS rule_id,
       f.name AS rule_name, f.created_at AS rule_created_at, f.fired_at, f.value, f.message
FROM fired f JOIN registered r ON r.name = f.name AND r.created_at = f.created_at"""


APPLY_COOLDOWN_SQL = f"""WITH registered AS ({REGISTER_RULES_SQL}), prior AS ({REPLAY_ALERTS_SQL}),
now AS ({EVALUATE_RULES_SQL})
SELECT n.name, n.created_at, n.fired_at, n.value, n.message
FROM now n JOIN registered r ON r.name = n.name AND r.created_at = n.created_at
WHERE NOT EXISTS (
  SELECT 1 FROM prior p
  WHERE p.name = n.name AND p.created_at = n.created_at AND p.fired_at < n.fired_at
    AND epoch_us(p.fired_at) >= epoch_us(n.fired_at) - CAST(r.window_minutes AS BIGINT) * 60000000)"""

FAILURE_RECOVERY_SQL = f"""WITH {SPAN_TABLE_CTE}, calls AS (
  SELECT fingerprint, run_id, tool, start_time, status = 'error' AS failed,
         row_number() OVER (PARTITION BY run_id, tool ORDER BY start_time, span_id) AS place
  FROM span_table WHERE kind = 'tool' AND tool <> ''
), f AS (
  SELECT f.*, (SELECT min(s.place) FROM calls s
               WHERE s.run_id = f.run_id AND s.tool = f.tool AND s.place > f.place AND NOT s.failed) AS next_place
  FROM calls f WHERE failed AND fingerprint IS NOT NULL
)
SELECT f.fingerprint, count(*) AS failures, count(next_place) AS recovered,
       count(DISTINCT CASE WHEN next_place IS NULL THEN f.run_id END) AS lost_runs,
       avg(next_place - f.place) AS mean_tries,
       avg(epoch_us(s.start_time) - epoch_us(f.start_time)) / 1000 AS mean_recovery_ms
FROM f LEFT JOIN calls s ON s.run_id = f.run_id AND s.tool = f.tool AND s.place = f.next_place
GROUP BY f.fingerprint"""

COMPARE_RUNS_SQL = f"""WITH {SPAN_TABLE_CTE}, roots AS (
  SELECT run_id, arg_min(span_id, (start_time, span_id)) AS root_id, min((start_time, span_id)) AS at,
         arg_min(struct_pack(a := agent), (start_time, span_id)).a AS agent
  FROM span_table WHERE kind = 'run' GROUP BY run_id
), flagged AS (
  SELECT *, run_id IN (SELECT run_id FROM span_table WHERE status = 'error') AS failed FROM roots
), pairs AS (
  SELECT f.run_id, f.agent, arg_max(g.run_id, g.at) AS baseline_run_id
  FROM flagged f JOIN flagged g ON f.agent = g.agent AND g.at < f.at
  WHERE f.failed AND NOT g.failed AND f.agent <> '' GROUP BY f.run_id, f.agent
), steps AS (
  SELECT s.run_id, s.span_id, s.kind, s.name, s.status,
         row_number() OVER (PARTITION BY s.run_id ORDER BY s.start_time, s.span_id) - 1 AS place
  FROM span_table s JOIN roots r USING (run_id) WHERE s.span_id <> r.root_id
), differing AS (
  SELECT p.run_id, min(f.place) AS place
  FROM pairs p JOIN steps f ON f.run_id = p.run_id
  LEFT JOIN steps b ON b.run_id = p.baseline_run_id AND b.place = f.place
  WHERE (b.kind = f.kind AND b.name = f.name) IS NOT TRUE GROUP BY p.run_id
), parted AS (
  SELECT p.*, coalesce(d.place, (SELECT count(*) FROM steps s WHERE s.run_id = p.run_id)) AS place
  FROM pairs p LEFT JOIN differing d USING (run_id)
)
SELECT p.run_id, p.baseline_run_id, p.agent, p.place AS shared_steps, f.span_id, f.name AS step, b.name AS baseline_step,
       (SELECT min(e.place) FROM steps e WHERE e.run_id = p.run_id AND e.status = 'error') AS first_failed_step
FROM parted p LEFT JOIN steps f ON f.run_id = p.run_id AND f.place = p.place
LEFT JOIN steps b ON b.run_id = p.baseline_run_id AND b.place = p.place"""


def _tokens(key: str) -> str:
    """A token count of ``attributes``: its own, or that of its token_usage when it has neither count itself."""
    def count(path: str) -> str:
        return (f"CASE WHEN json_type(attributes, '{path}') = 'UBIGINT' "
                f"THEN CAST(json_extract(attributes, '{path}') AS HUGEINT) END")

    neither = f"coalesce({count('$.prompt_tokens')}, {count('$.completion_tokens')}) IS NULL"
    return f"CASE WHEN {neither} THEN {count('$.token_usage.' + key)} ELSE {count('$.' + key)} END"


REPRICE_SPANS_SQL = f"""WITH {SPAN_TABLE_CTE}, calls AS (
  SELECT day, coalesce(model, 'unknown') AS model, cost_usd, {_tokens('prompt_tokens')} AS p, {_tokens('completion_tokens')} AS c
  FROM span_table WHERE kind = 'llm' AND status <> 'error'
), matched AS (
  SELECT m.model, arg_min(pr, pr.priority) AS pr
  FROM (SELECT DISTINCT model FROM calls) m JOIN prices pr ON starts_with(m.model, pr.prefix) GROUP BY m.model
), priced AS (
  SELECT day, model, cost_usd, CAST((coalesce(p, 0) * coalesce(pr.prompt_nano_usd, 1000)
         + coalesce(c, 0) * coalesce(pr.completion_nano_usd, 2000) + 500) // 1000 AS DOUBLE) / 1000000 AS new_cost
  FROM calls LEFT JOIN matched USING (model) WHERE coalesce(p, c) IS NOT NULL
)
SELECT day, model, count(*) AS calls, count(*) FILTER (cost_usd <> new_cost) AS changed_calls,
       CAST(round(sum(CAST(cost_usd AS DECIMAL(38, 12))), 6) AS DOUBLE) AS old_cost_usd,
       CAST(round(sum(CAST(new_cost AS DECIMAL(38, 12))), 6) AS DOUBLE) AS new_cost_usd
FROM priced GROUP BY day, model"""

# Delivered spans, logged model calls (which win) and paired callbacks, with inherited agents and failed roots.
BUILD_TRACE_STORE_SQL = f"""WITH {SPAN_TABLE_CTE}, imported AS ({IMPORT_LLM_RESPONSES_SQL}), paired AS ({PAIR_CALLBACKS_SQL}),
logged AS (
  SELECT span_id, run_id, name, kind, status, start_time, agent, cost_usd FROM imported
  UNION ALL
  SELECT 'callback ' || callback_id || ' ' || start_seq, run_id, name, kind, status, start_time, NULL, 0.0 FROM paired
), combined AS (
  SELECT span_id, run_id, kind, status, start_time, agent, cost_usd FROM span_table
  WHERE span_id NOT IN (SELECT span_id FROM imported)
  UNION ALL
  SELECT span_id, coalesce(nullif(run_id, ''), 'run of ' || span_id), CASE WHEN coalesce(run_id, '') = '' THEN 'run' ELSE kind END,
         status, start_time, CASE WHEN coalesce(run_id, '') = '' THEN coalesce(nullif(agent, ''), name) ELSE agent END, cost_usd
  FROM logged
), roots AS (
  SELECT run_id, arg_min(span_id, (start_time, span_id)) AS root_id,
         arg_min(struct_pack(a := agent), (start_time, span_id)).a AS root_agent
  FROM combined WHERE kind = 'run' GROUP BY run_id
), failed AS (
  SELECT DISTINCT run_id FROM combined JOIN roots USING (run_id) WHERE span_id <> root_id AND status = 'error'
), finished AS (
  SELECT kind, cost_usd, coalesce(nullif(coalesce(nullif(agent, ''), root_agent), ''), 'unknown') AS agent,
         status = 'error' OR (span_id IS NOT DISTINCT FROM root_id AND run_id IN (SELECT run_id FROM failed)) AS failed
  FROM combined LEFT JOIN roots USING (run_id)
)
SELECT agent, count(*) FILTER (kind = 'run') AS runs, count(*) FILTER (kind = 'run' AND failed) AS failed_runs,
       count(*) AS spans, count(*) FILTER (kind <> 'run' AND failed) AS failed_spans,
       count(*) FILTER (kind = 'llm') AS llm_calls,
       CAST(round(sum(CAST(cost_usd AS DECIMAL(38, 12))), 6) AS DOUBLE) AS cost_usd
FROM finished GROUP BY agent"""


REFERENCE_SQL: dict[str, str] = {
    "ingest_spans": INGEST_SPANS_SQL,
    "validate_spans": VALIDATE_SPANS_SQL,
    "normalize_messages": NORMALIZE_MESSAGES_SQL,
    "fingerprint_errors": FINGERPRINT_ERRORS_SQL,
    "filter_errors": FILTER_ERRORS_SQL,
    "error_groups": ERROR_GROUPS_SQL,
    "error_group_reach": ERROR_GROUP_REACH_SQL,
    "error_feed": ERROR_FEED_SQL,
    "error_feed_totals": ERROR_FEED_TOTALS_SQL,
    "error_group_daily": ERROR_GROUP_DAILY_SQL,
    "pick_roots": PICK_ROOTS_SQL,
    "run_rollup": RUN_ROLLUP_SQL,
    "first_error": FIRST_ERROR_SQL,
    "overview_stats": OVERVIEW_STATS_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "top_failing_tools": TOP_FAILING_TOOLS_SQL,
    "top_failing_agents": TOP_FAILING_AGENTS_SQL,
    "tool_failure_daily": TOOL_FAILURE_DAILY_SQL,
    "service_health": SERVICE_HEALTH_SQL,
    "validate_rules": VALIDATE_RULES_SQL,
    "extract_llm_usage": EXTRACT_LLM_USAGE_SQL,
    "price_llm_calls": PRICE_LLM_CALLS_SQL,
    "price_llm_calls_longest": PRICE_LLM_CALLS_LONGEST_SQL,
    "read_span_batches": READ_SPAN_BATCHES_SQL,
    "promote_orphans": PROMOTE_ORPHANS_SQL,
    "flatten_spans": FLATTEN_SPANS_SQL,
    "upsert_spans": UPSERT_SPANS_SQL,
    "run_summaries": RUN_SUMMARIES_SQL,
    "list_runs": LIST_RUNS_SQL,
    "agent_daily_runs": AGENT_DAILY_RUNS_SQL,
    "filter_runs": FILTER_RUNS_SQL,
    "run_spans": RUN_SPANS_SQL,
    "run_details": RUN_DETAILS_SQL,
    "trace_timeline": TRACE_TIMELINE_SQL,
    "inherit_run_context": INHERIT_RUN_CONTEXT_SQL,
    "propagate_failure": PROPAGATE_FAILURE_SQL,
    "derive_durations": DERIVE_DURATIONS_SQL,
    "locate_failures": LOCATE_FAILURES_SQL,
    "tail_sample": TAIL_SAMPLE_SQL,
    "new_error_groups": NEW_ERROR_GROUPS_SQL,
    "daily_model_cost": DAILY_MODEL_COST_SQL,
    "scope_metrics": SCOPE_METRICS_SQL,
    "fingerprint_drift": FINGERPRINT_DRIFT_SQL,
    "health_report": OVERVIEW_STATS_SQL,
    "write_span_table": WRITE_SPAN_TABLE_SQL,
    "import_llm_responses": IMPORT_LLM_RESPONSES_SQL,
    "explode_thoughts": EXPLODE_THOUGHTS_SQL,
    "evaluate_rules": EVALUATE_RULES_SQL,
    "collect_thoughts": COLLECT_THOUGHTS_SQL,
    "pair_callbacks": PAIR_CALLBACKS_SQL,
    "cap_payloads": CAP_PAYLOADS_SQL,
    "enrich_spans": ENRICH_SPANS_SQL,
    "model_failure_daily": MODEL_FAILURE_DAILY_SQL,
    "error_group_spikes": ERROR_GROUP_SPIKES_SQL,
    "slowest_runs": SLOWEST_RUNS_SQL,
    "retry_storms": RETRY_STORMS_SQL,
    "run_critical_path": RUN_CRITICAL_PATH_SQL,
    "trace_depths": TRACE_DEPTHS_SQL,
    "replay_alerts": REPLAY_ALERTS_SQL,
    "recent_firings": RECENT_FIRINGS_SQL,
    "register_rules": REGISTER_RULES_SQL,
    "list_rules": LIST_RULES_SQL,
    "record_firings": RECORD_FIRINGS_SQL,
    "alert_cycle": RECORD_FIRINGS_SQL,
    "apply_cooldown": APPLY_COOLDOWN_SQL,
    "build_trace_store": BUILD_TRACE_STORE_SQL,
    "compare_runs": COMPARE_RUNS_SQL,
    "failure_recovery": FAILURE_RECOVERY_SQL,
    "reprice_spans": REPRICE_SPANS_SQL,
}
