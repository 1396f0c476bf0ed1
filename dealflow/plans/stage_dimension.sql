-- One row per stage id: pipeline, stripped labels, numeric probability; last occurrence wins.
WITH p AS (
    SELECT *, row_number() OVER () AS pipeline_pos FROM pipelines
),
entries AS (
    SELECT pipeline_id, label AS pipeline_label, pipeline_pos,
        unnest(stages) AS stage, generate_subscripts(stages, 1) AS stage_pos
    FROM p
)
SELECT stage.id AS stage_id, pipeline_id,
    regexp_replace(pipeline_label, '^\s+|\s+$', '', 'g') AS pipeline_label,
    regexp_replace(stage.label, '^\s+|\s+$', '', 'g') AS stage_label,
    try_cast(regexp_replace(stage.probability, '^\s+|\s+$', '', 'g') AS DOUBLE) AS probability
FROM entries WHERE stage.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stage.id ORDER BY pipeline_pos DESC, stage_pos DESC) = 1
