-- The offer feed with technology names. Unknown codes stay, as text.
SELECT iso, coalesce(name, CAST(unit_type AS VARCHAR)) AS technology, timestamp,
       wavg_price, economic_max, economic_min, emergency_max
FROM offer_feed
LEFT JOIN (VALUES
    (1, 'Single Boiler'),
    (2, 'Multiple Boiler'),
    (3, 'Bleed Steam Unit'),
    (4, 'Steam Turbine'),
    (5, 'Combine Cycle ST'),
    (11, 'Boiling Water Reactor'),
    (12, 'Pressurized Water Reactor'),
    (21, 'Industrial CT'),
    (22, 'Single Engine Jet'),
    (23, 'Two Engine Jet - One Expander Turbines'),
    (24, 'Two Engine Jet - Two Expander Turbines'),
    (25, 'Eight Engine Jet'),
    (26, 'Regenerative Unit'),
    (27, 'Combustion Turbine'),
    (31, 'All Diesel Units'),
    (41, 'Run of River'),
    (42, 'Pumped Storage'),
    (51, 'Combined Cycle CT'),
    (52, 'Combined Cycle Aggregate'),
    (61, 'Wind'),
    (71, 'Other Fossil'),
    (72, 'Other Peaker'),
    (86, 'Steam Max Schedule'),
    (87, 'DR Type1'),
    (88, 'DR Type2'),
    (89, 'External Resource'),
    (99, 'Demand Response')
) AS names (unit_type, name) USING (unit_type)
