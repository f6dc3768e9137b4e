-- First matching rule group (theorem, advisor, trend) on the lower-cased question; else null.
SELECT query_id,
       CASE WHEN question IS NULL OR question = '' THEN NULL
            WHEN regexp_matches(lower(question), '(\btheorem\b|\bprove[sd]?\b|\bproof\b|\blemma\b|\bproposition\b|\bcorollary\b)') THEN 'theorem'
            WHEN regexp_matches(lower(question), '(\badvisor\b|\bsupervisor\b|\bresearchers?\b|who (works|studies|is working)|\bcollaborat|\bphd\b)') THEN 'advisor'
            WHEN regexp_matches(lower(question), '(\btrend|how many papers|\bgrowth\b|growing|over the years|over time|\bpopular(ity)?\b)') THEN 'trend'
       END AS route
FROM questions
