-- Every stage entry of every pipeline as stored text; absent values are empty.
WITH p AS (
    SELECT *, row_number() OVER () AS pipeline_pos FROM pipelines
),
entries AS (
    SELECT pipeline_id, label AS pipeline_label, pipeline_pos,
        unnest(stages) AS stage, generate_subscripts(stages, 1) AS stage_pos
    FROM p
)
SELECT coalesce(pipeline_id, '') AS pipeline_id, coalesce(pipeline_label, '') AS pipeline_label,
    coalesce(stage.id, '') AS stage_id, coalesce(stage.label, '') AS stage_label,
    coalesce(CAST(stage.display_order AS VARCHAR), '') AS display_order,
    coalesce(stage.probability, '') AS probability
FROM entries
