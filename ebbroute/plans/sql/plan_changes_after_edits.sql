-- uses: scenario_places = places_before_and_after_edits, corrected_legs
SELECT id, by_sea,
    CASE WHEN o.scenario IS NULL THEN 'added' WHEN n.scenario IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    o.destination_id AS old_destination_id, n.destination_id AS new_destination_id,
    o.num_evacuees AS old_evacuees, n.num_evacuees AS new_evacuees
FROM (FROM corrected_legs WHERE scenario = 'old') o
FULL JOIN (FROM corrected_legs WHERE scenario = 'new') n USING (id, by_sea)
WHERE change_kind != 'changed' OR o.destination_id IS DISTINCT FROM n.destination_id
    OR o.num_evacuees IS DISTINCT FROM n.num_evacuees
