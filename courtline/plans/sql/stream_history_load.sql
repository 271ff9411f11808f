-- Consuming every landed file exactly once yields the refined history.
SELECT * FROM refine_box_scores
