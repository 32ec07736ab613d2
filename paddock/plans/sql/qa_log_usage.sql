-- Request count and rounded mean tokens and latency per retrieval mode.
SELECT use_retrieval,
       count(*) AS requests,
       round(avg(prompt_tokens))::DOUBLE AS avg_prompt_tokens,
       round(avg(completion_tokens))::DOUBLE AS avg_completion_tokens,
       round(avg(latency_ms))::DOUBLE AS avg_latency_ms
FROM ask_log
GROUP BY use_retrieval
