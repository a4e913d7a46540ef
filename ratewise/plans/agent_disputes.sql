-- The dispute table folded from confirmed agent commands, for DuckDB over agent_actions.
WITH decisions AS (
    WITH events AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY token, phase, ts ORDER BY action_id) AS rn FROM agent_actions
        ) WHERE rn = 1
    ), stages AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY token ORDER BY ts) AS sn FROM events WHERE phase = 'STAGE'
        ) WHERE sn = 1
    ), cancels AS (
        SELECT token, min(ts) AS first_cancel_ts, count(*) AS n_cancel FROM events WHERE phase = 'CANCEL' GROUP BY token
    ), confirms AS (
        SELECT c.*, s.ts AS stage_ts, x.first_cancel_ts,
               c.user_email IS NOT NULL AND c.ts >= s.ts AND c.ts <= s.ts + INTERVAL 600 SECOND
                 AND (x.first_cancel_ts IS NULL OR x.first_cancel_ts > c.ts) AS valid,
               c.user_email IS NOT NULL AND c.ts > s.ts + INTERVAL 600 SECOND AS late
        FROM events c JOIN stages s USING (token) LEFT JOIN cancels x USING (token)
        WHERE c.phase = 'CONFIRM'
    ), firsts AS (
        SELECT token, arg_min_null(ts, ts) FILTER (WHERE valid) AS confirm_ts,
               arg_min_null(user_email, ts) FILTER (WHERE valid) AS confirmed_by,
               arg_min_null(request_id, ts) FILTER (WHERE valid) AS confirm_request_id,
               count(*) FILTER (WHERE late) AS n_late,
               count(*) FILTER (WHERE user_email IS NULL) AS n_nouser
        FROM confirms GROUP BY token
    )
    SELECT s.token, s.action, s.target_id, s.customer_id, s.new_status, s.reason, s.ts AS stage_ts,
           CASE
             WHEN f.confirm_ts IS NOT NULL AND s.action IN ('acknowledge_anomaly', 'create_dispute', 'update_dispute_status')
                  AND (s.action <> 'update_dispute_status' OR coalesce(s.new_status IN ('OPEN', 'UNDER_REVIEW', 'ESCALATED',
                       'RESOLVED_CREDIT', 'RESOLVED_NO_ACTION', 'CLOSED'), false)) THEN 'CONFIRMED'
             WHEN f.confirm_ts IS NOT NULL THEN 'REJECTED'
             WHEN coalesce(x.n_cancel, 0) > 0 THEN 'CANCELLED'
             WHEN coalesce(f.n_late, 0) > 0 THEN 'EXPIRED'
             WHEN coalesce(f.n_nouser, 0) > 0 THEN 'NO_USER'
             ELSE 'PENDING'
           END AS outcome,
           f.confirm_ts, f.confirmed_by, f.confirm_request_id, s.persona, s.disputed_amount_usd
    FROM stages s LEFT JOIN firsts f USING (token) LEFT JOIN cancels x USING (token)
), applied AS (
    SELECT * FROM decisions WHERE outcome = 'CONFIRMED'
), created AS (
    SELECT 'DSP-' || token AS dispute_id, customer_id, reason AS description, disputed_amount_usd,
           confirm_ts AS created_at, token AS created_token
    FROM applied WHERE action = 'create_dispute'
), updates AS (
    SELECT u.target_id AS dispute_id, u.new_status, u.confirm_ts, u.token
    FROM applied u JOIN created c ON u.target_id = c.dispute_id
    WHERE u.action = 'update_dispute_status'
      AND (c.created_at < u.confirm_ts OR (c.created_at = u.confirm_ts AND c.created_token < u.token))
), last_update AS (
    SELECT dispute_id, arg_max(new_status, (confirm_ts, token)) AS status, max(confirm_ts) AS updated_at
    FROM updates GROUP BY dispute_id
)
SELECT c.dispute_id, c.customer_id, 'AGENT_CREATED' AS dispute_type, coalesce(l.status, 'OPEN') AS status,
       c.description, c.disputed_amount_usd, 'agent' AS created_by, c.created_at,
       coalesce(l.updated_at, c.created_at) AS updated_at
FROM created c LEFT JOIN last_update l USING (dispute_id)
