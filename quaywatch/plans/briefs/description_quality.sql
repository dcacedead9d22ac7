SELECT
    bcr_id,
    len([
        phrase
        FOR phrase IN [
            'All release notes', 'release notes', 'Behavior change policy', 'Current bundles', 'Client versions',
            'Monthly release notes', 'Vendor Connector', 'Native SDK', 'Bundle (Disabled'
        ]
        IF contains(lower(left(description, 600)), lower(phrase))
    ])::INTEGER AS signal_count,
    signal_count >= 3 AS polluted,
    coalesce(description, '') <> '' AND NOT polluted AS usable
FROM notice_registry
