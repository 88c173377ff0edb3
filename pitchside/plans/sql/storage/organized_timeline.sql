-- uses: match_timeline
SELECT * FROM match_timeline
