WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), masked AS (SELECT *, CASE WHEN role = 'assistant' THEN text ELSE '' END AS loss_text FROM turns)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text)) AS turns_sha256,
    sum(length(loss_text))::BIGINT AS loss_chars,
    sha256(string_agg(loss_text, '' ORDER BY turn, role, text)) AS loss_sha256
FROM masked GROUP BY conv_id
