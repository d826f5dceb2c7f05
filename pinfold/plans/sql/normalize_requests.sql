WITH cut AS (
    SELECT seq, argument,
        NOT regexp_matches(argument, '^(ssh|git|https)://') AS is_aur,
        split_part(split_part(argument, '#', 1), '!', 1) AS given,
        regexp_replace(argument, '![^!]*$', '') AS unhinted
    FROM requests
    WHERE kind = 'add'
), located AS (
    SELECT *, CASE WHEN contains(unhinted, '#') THEN substr(unhinted, instr(unhinted, '#') + 1) ELSE '' END AS place
    FROM cut
), stripped AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(place, 'PKGBUILD$', ''), '^/', ''), '/$', '') AS folder
    FROM located
)
SELECT seq, is_aur,
    CASE WHEN is_aur OR ends_with(given, '.git') THEN given ELSE given || '.git' END AS source,
    CASE WHEN folder = '' THEN 'PKGBUILD' ELSE folder || '/PKGBUILD' END AS pkgbuild_path,
    CASE WHEN contains(argument, '!') THEN nullif(substr(argument, instr(argument, '!') + 1), '') END AS name_hint
FROM stripped
