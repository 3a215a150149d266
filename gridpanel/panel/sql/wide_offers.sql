-- One row per market and hour, with four columns for each known technology.
PIVOT (
    SELECT * REPLACE (regexp_replace(lower(technology), '[^a-z0-9]+', '_', 'g') AS technology)
    FROM decode_technology
)
ON technology IN (
    'single_boiler', 'multiple_boiler', 'bleed_steam_unit', 'steam_turbine', 'combine_cycle_st',
    'boiling_water_reactor', 'pressurized_water_reactor', 'industrial_ct', 'single_engine_jet',
    'two_engine_jet_one_expander_turbines', 'two_engine_jet_two_expander_turbines',
    'eight_engine_jet', 'regenerative_unit', 'combustion_turbine', 'all_diesel_units',
    'run_of_river', 'pumped_storage', 'combined_cycle_ct', 'combined_cycle_aggregate', 'wind',
    'other_fossil', 'other_peaker', 'steam_max_schedule', 'dr_type1', 'dr_type2',
    'external_resource', 'demand_response'
)
USING avg(wavg_price) AS wavg_price, avg(economic_max) AS economic_max,
      avg(economic_min) AS economic_min, avg(emergency_max) AS emergency_max
GROUP BY iso, timestamp
