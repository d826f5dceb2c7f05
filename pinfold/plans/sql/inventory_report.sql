-- uses: plan_installs
SELECT host, name,
    CASE WHEN contains(lower(git_url), 'registry.test') THEN 'AUR'
        WHEN contains(lower(git_url), 'forge.test')
            THEN format('Github ({})', git_url[position('forge.test' IN git_url) + length('forge.test/'):-5])
        ELSE format('Git ({})', git_url) END AS origin,
    coalesce(built_version, 'Not built') AS built_version,
    coalesce(installed_version, 'Not installed') AS installed_version
FROM plan_installs JOIN packages USING (name)
