-- There is no look-ahead here, so a copy button at the start of a line gets a blank line before it, which ends a block.
WITH found AS (
    SELECT
        bcr_id,
        unnest([1, 2, 3, 4]) AS marking,
        unnest([
            regexp_extract_all(description, '(?s)```[a-zA-Z]*(.*?)```', 1),
            regexp_extract_all(
                regexp_replace(description, '(?i)\n(Copy code)', chr(10) || chr(10) || chr(1) || '\1', 'g'),
                '(?i)Copy code[\s\v\x85\pZ]*\n((?:[^\n\x01]+\n?){1,30})',
                1
            ),
            regexp_extract_all(description, '(?m)(?:(?:^|\n)(?: {4}|\t)[^\n]+)+'),
            regexp_extract_all(description, '(?is):::(?:note|tip|warning|caution)[^\n]*\n(.*?):::', 1)
        ]) AS blocks
    FROM notice_registry
),
blocks AS (SELECT bcr_id, marking, generate_subscripts(blocks, 1) AS place, unnest(blocks) AS block FROM found),
examples AS (
    SELECT
        bcr_id, marking, place,
        trim(if(marking = 3, regexp_replace(block, '(?m)^( {4}|\t)', '', 'g'), block), {{white_space}}) AS code
    FROM blocks
    WHERE length(trim(block, {{white_space}})) > [10, 10, 15, 0][marking] AND regexp_matches(upper(block), [
        '',
        'SELECT|INSERT|UPDATE|CREATE|ALTER|DROP|WITH',
        'SELECT|INSERT|UPDATE|CREATE|ALTER|DROP|WITH|FROM',
        'SELECT|CREATE|ALTER|DROP'
    ][marking])
    QUALIFY marking IN (4, min(marking) OVER (PARTITION BY bcr_id))
),
different AS (
    SELECT * FROM examples QUALIFY row_number() OVER (PARTITION BY bcr_id, left(code, 80) ORDER BY marking, place) = 1
)
SELECT bcr_id, (row_number() OVER (PARTITION BY bcr_id ORDER BY marking, place))::INTEGER AS example_no, code
FROM different
QUALIFY example_no <= 8
