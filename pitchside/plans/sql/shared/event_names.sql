-- The eight event types.
SELECT * FROM (VALUES
    (10, 'var'), (14, 'goal'), (15, 'owngoal'), (16, 'penalty'), (17, 'missed_penalty'),
    (18, 'substitution'), (19, 'yellowcard'), (20, 'redcard')) AS t(event_type_id, type_name)
