-- uses: fact_totals, extend_match_facts
SELECT * FROM extend_match_facts
UNION ALL
SELECT * FROM fact_totals ANTI JOIN extend_match_facts USING (match_id)
