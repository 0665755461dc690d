-- Contract violations of the transformed incident_source: one row per
-- source row and broken rule, with its incident_id and event_id as read.
WITH src AS (
  SELECT * RENAME (occurred_at AS date_time, ils_number AS ils_no)
  FROM incident_source
)
SELECT incident_id, event_id, 'incident_id' AS column_name, 'not_null' AS rule FROM src WHERE incident_id IS NULL
UNION ALL
SELECT incident_id, event_id, 'incident_id' AS column_name, 'fits_int32' AS rule FROM src WHERE incident_id < -2147483648 OR incident_id > 2147483647
UNION ALL
SELECT incident_id, event_id, 'parent_id' AS column_name, 'whole_number' AS rule FROM src WHERE NOT isnan(parent_id) AND (isinf(parent_id) OR parent_id <> floor(parent_id))
UNION ALL
SELECT incident_id, event_id, 'parent_id' AS column_name, 'fits_int32' AS rule FROM src WHERE NOT isnan(parent_id) AND NOT isinf(parent_id) AND parent_id = floor(parent_id) AND (parent_id < -2147483648 OR parent_id > 2147483647)
UNION ALL
SELECT incident_id, event_id, 'event_id' AS column_name, 'not_null' AS rule FROM src WHERE event_id IS NULL
UNION ALL
SELECT incident_id, event_id, 'event_id' AS column_name, 'fits_int32' AS rule FROM src WHERE event_id < -2147483648 OR event_id > 2147483647
UNION ALL
SELECT incident_id, event_id, 'title' AS column_name, 'max_length' AS rule FROM src WHERE length(title) > 100
UNION ALL
SELECT incident_id, event_id, 'status' AS column_name, 'max_length' AS rule FROM src WHERE length(status) > 100
UNION ALL
SELECT incident_id, event_id, 'engineer' AS column_name, 'max_length' AS rule FROM src WHERE length(engineer) > 100
UNION ALL
SELECT incident_id, event_id, 'uge_category' AS column_name, 'max_length' AS rule FROM src WHERE length(uge_category) > 100
UNION ALL
SELECT incident_id, event_id, 'uge_category_details' AS column_name, 'max_length' AS rule FROM src WHERE length(uge_category_details) > 200
UNION ALL
SELECT incident_id, event_id, 'energy_release' AS column_name, 'max_length' AS rule FROM src WHERE length(energy_release) > 100
UNION ALL
SELECT incident_id, event_id, 'water_present' AS column_name, 'max_length' AS rule FROM src WHERE length(water_present) > 100
UNION ALL
SELECT incident_id, event_id, 'failed_within_24hrs_of_pumping' AS column_name, 'max_length' AS rule FROM src WHERE length(failed_within_24hrs_of_pumping) > 100
UNION ALL
SELECT incident_id, event_id, 'cprr_completed' AS column_name, 'max_length' AS rule FROM src WHERE length(cprr_completed) > 100
UNION ALL
SELECT incident_id, event_id, 'cprr_present' AS column_name, 'max_length' AS rule FROM src WHERE length(cprr_present) > 100
UNION ALL
SELECT incident_id, event_id, 'cprr_effective' AS column_name, 'max_length' AS rule FROM src WHERE length(cprr_effective) > 100
UNION ALL
SELECT incident_id, event_id, 'circuit_name' AS column_name, 'max_length' AS rule FROM src WHERE length(circuit_name) > 100
UNION ALL
SELECT incident_id, event_id, 'voltage_facility' AS column_name, 'max_length' AS rule FROM src WHERE length(voltage_facility) > 100
UNION ALL
SELECT incident_id, event_id, 'substation' AS column_name, 'max_length' AS rule FROM src WHERE length(substation) > 100
UNION ALL
SELECT incident_id, event_id, 'switching_center' AS column_name, 'max_length' AS rule FROM src WHERE length(switching_center) > 100
UNION ALL
SELECT incident_id, event_id, 'electrical_system' AS column_name, 'max_length' AS rule FROM src WHERE length(electrical_system) > 100
UNION ALL
SELECT incident_id, event_id, 'saidi_rank' AS column_name, 'whole_number' AS rule FROM src WHERE NOT isnan(saidi_rank) AND (isinf(saidi_rank) OR saidi_rank <> floor(saidi_rank))
UNION ALL
SELECT incident_id, event_id, 'saidi_rank' AS column_name, 'fits_int32' AS rule FROM src WHERE NOT isnan(saidi_rank) AND NOT isinf(saidi_rank) AND saidi_rank = floor(saidi_rank) AND (saidi_rank < -2147483648 OR saidi_rank > 2147483647)
UNION ALL
SELECT incident_id, event_id, 'circuit_reliability' AS column_name, 'max_length' AS rule FROM src WHERE length(circuit_reliability) > 100
UNION ALL
SELECT incident_id, event_id, 'protection_type' AS column_name, 'max_length' AS rule FROM src WHERE length(protection_type) > 100
UNION ALL
SELECT incident_id, event_id, 'operated_protection' AS column_name, 'max_length' AS rule FROM src WHERE length(operated_protection) > 100
UNION ALL
SELECT incident_id, event_id, 'fast_curve_enabled' AS column_name, 'max_length' AS rule FROM src WHERE length(fast_curve_enabled) > 100
UNION ALL
SELECT incident_id, event_id, 'operation_count' AS column_name, 'fits_int32' AS rule FROM src WHERE operation_count < -2147483648 OR operation_count > 2147483647
UNION ALL
SELECT incident_id, event_id, 'lockout' AS column_name, 'max_length' AS rule FROM src WHERE length(lockout) > 50
UNION ALL
SELECT incident_id, event_id, 'interruptions' AS column_name, 'fits_int32' AS rule FROM src WHERE interruptions < -2147483648 OR interruptions > 2147483647
UNION ALL
SELECT incident_id, event_id, 'oms_id' AS column_name, 'fits_int32' AS rule FROM src WHERE oms_id < -2147483648 OR oms_id > 2147483647
UNION ALL
SELECT incident_id, event_id, 'ils_no' AS column_name, 'fits_int32' AS rule FROM src WHERE ils_no < -2147483648 OR ils_no > 2147483647
UNION ALL
SELECT incident_id, event_id, 'reclose_count' AS column_name, 'fits_int32' AS rule FROM src WHERE reclose_count < -2147483648 OR reclose_count > 2147483647
UNION ALL
SELECT incident_id, event_id, 'cable_type' AS column_name, 'max_length' AS rule FROM src WHERE length(cable_type) > 100
UNION ALL
SELECT incident_id, event_id, 'cable_size' AS column_name, 'max_length' AS rule FROM src WHERE length(cable_size) > 100
UNION ALL
SELECT incident_id, event_id, 'travel_method' AS column_name, 'max_length' AS rule FROM src WHERE length(travel_method) > 100
UNION ALL
SELECT incident_id, event_id, 'main_or_tap' AS column_name, 'max_length' AS rule FROM src WHERE length(main_or_tap) > 100
UNION ALL
SELECT incident_id, event_id, 'install_year' AS column_name, 'whole_number' AS rule FROM src WHERE NOT isnan(install_year) AND (isinf(install_year) OR install_year <> floor(install_year))
UNION ALL
SELECT incident_id, event_id, 'install_year' AS column_name, 'fits_int32' AS rule FROM src WHERE NOT isnan(install_year) AND NOT isinf(install_year) AND install_year = floor(install_year) AND (install_year < -2147483648 OR install_year > 2147483647)
UNION ALL
SELECT incident_id, event_id, 'floc' AS column_name, 'max_length' AS rule FROM src WHERE length(floc) > 100
UNION ALL
SELECT incident_id, event_id, 'structure_type' AS column_name, 'max_length' AS rule FROM src WHERE length(structure_type) > 100
UNION ALL
SELECT incident_id, event_id, 'structure_category' AS column_name, 'max_length' AS rule FROM src WHERE length(structure_category) > 100
UNION ALL
SELECT incident_id, event_id, 'address' AS column_name, 'max_length' AS rule FROM src WHERE length(address) > 500
UNION ALL
SELECT incident_id, event_id, 'start_up' AS column_name, 'max_length' AS rule FROM src WHERE length(start_up) > 50
UNION ALL
SELECT incident_id, event_id, 'district_no' AS column_name, 'fits_int32' AS rule FROM src WHERE district_no < -2147483648 OR district_no > 2147483647
UNION ALL
SELECT incident_id, event_id, 'district_name' AS column_name, 'max_length' AS rule FROM src WHERE length(district_name) > 50
UNION ALL
SELECT incident_id, event_id, 'hfra' AS column_name, 'max_length' AS rule FROM src WHERE length(hfra) > 50
UNION ALL
SELECT incident_id, event_id, 'fuel_bed' AS column_name, 'max_length' AS rule FROM src WHERE length(fuel_bed) > 50
UNION ALL
SELECT incident_id, event_id, 'land_use' AS column_name, 'max_length' AS rule FROM src WHERE length(land_use) > 50
UNION ALL
SELECT incident_id, event_id, 'comments' AS column_name, 'max_length' AS rule FROM src WHERE length(comments) > 5000
UNION ALL
SELECT incident_id, event_id, 'key_learnings' AS column_name, 'max_length' AS rule FROM src WHERE length(key_learnings) > 5000
UNION ALL
SELECT incident_id, event_id, 'root_cause' AS column_name, 'max_length' AS rule FROM src WHERE length(root_cause) > 100
UNION ALL
SELECT incident_id, event_id, 'root_specifics' AS column_name, 'max_length' AS rule FROM src WHERE length(root_specifics) > 500
UNION ALL
SELECT incident_id, event_id, 'root_fault_type' AS column_name, 'max_length' AS rule FROM src WHERE length(root_fault_type) > 50
UNION ALL
SELECT incident_id, event_id, 'root_fault_location' AS column_name, 'max_length' AS rule FROM src WHERE length(root_fault_location) > 100
UNION ALL
SELECT incident_id, event_id, 'root_fault_magnitude' AS column_name, 'max_length' AS rule FROM src WHERE length(root_fault_magnitude) > 50
UNION ALL
SELECT incident_id, event_id, 'root_equip_location' AS column_name, 'max_length' AS rule FROM src WHERE length(root_equip_location) > 50
UNION ALL
SELECT incident_id, event_id, 'root_equip_category' AS column_name, 'max_length' AS rule FROM src WHERE length(root_equip_category) > 500
UNION ALL
SELECT incident_id, event_id, 'root_equip_subcategory' AS column_name, 'max_length' AS rule FROM src WHERE length(root_equip_subcategory) > 500
UNION ALL
SELECT incident_id, event_id, 'intermediate_cause' AS column_name, 'max_length' AS rule FROM src WHERE length(intermediate_cause) > 100
UNION ALL
SELECT incident_id, event_id, 'intermediate_specifics' AS column_name, 'max_length' AS rule FROM src WHERE length(intermediate_specifics) > 500
UNION ALL
SELECT incident_id, event_id, 'intermediate_fault_type' AS column_name, 'max_length' AS rule FROM src WHERE length(intermediate_fault_type) > 50
UNION ALL
SELECT incident_id, event_id, 'intermediate_fault_location' AS column_name, 'max_length' AS rule FROM src WHERE length(intermediate_fault_location) > 100
UNION ALL
SELECT incident_id, event_id, 'intermediate_fault_magnitude' AS column_name, 'max_length' AS rule FROM src WHERE length(intermediate_fault_magnitude) > 50
UNION ALL
SELECT incident_id, event_id, 'intermediate_equip_location' AS column_name, 'max_length' AS rule FROM src WHERE length(intermediate_equip_location) > 50
UNION ALL
SELECT incident_id, event_id, 'intermediate_equip_category' AS column_name, 'max_length' AS rule FROM src WHERE length(intermediate_equip_category) > 500
UNION ALL
SELECT incident_id, event_id, 'intermediate_equip_subcategory' AS column_name, 'max_length' AS rule FROM src WHERE length(intermediate_equip_subcategory) > 500
UNION ALL
SELECT incident_id, event_id, 'primary_cause' AS column_name, 'max_length' AS rule FROM src WHERE length(primary_cause) > 100
UNION ALL
SELECT incident_id, event_id, 'primary_specifics' AS column_name, 'max_length' AS rule FROM src WHERE length(primary_specifics) > 500
UNION ALL
SELECT incident_id, event_id, 'primary_fault_type' AS column_name, 'max_length' AS rule FROM src WHERE length(primary_fault_type) > 50
UNION ALL
SELECT incident_id, event_id, 'primary_fault_location' AS column_name, 'max_length' AS rule FROM src WHERE length(primary_fault_location) > 50
UNION ALL
SELECT incident_id, event_id, 'primary_fault_magnitude' AS column_name, 'max_length' AS rule FROM src WHERE length(primary_fault_magnitude) > 50
UNION ALL
SELECT incident_id, event_id, 'primary_equip_location' AS column_name, 'max_length' AS rule FROM src WHERE length(primary_equip_location) > 50
UNION ALL
SELECT incident_id, event_id, 'primary_equip_category' AS column_name, 'max_length' AS rule FROM src WHERE length(primary_equip_category) > 500
UNION ALL
SELECT incident_id, event_id, 'primary_equip_subcategory' AS column_name, 'max_length' AS rule FROM src WHERE length(primary_equip_subcategory) > 500
UNION ALL
SELECT incident_id, event_id, 'adi_ati' AS column_name, 'max_length' AS rule FROM src WHERE length(adi_ati) > 50
UNION ALL
SELECT incident_id, event_id, 'last_plp' AS column_name, 'max_length' AS rule FROM src WHERE length(last_plp) > 50
UNION ALL
SELECT incident_id, event_id, 'oh_ir_date' AS column_name, 'max_length' AS rule FROM src WHERE length(oh_ir_date) > 50
UNION ALL
SELECT incident_id, event_id, 'eoi_date' AS column_name, 'max_length' AS rule FROM src WHERE length(eoi_date) > 50
UNION ALL
SELECT incident_id, event_id, 'last_eoi' AS column_name, 'max_length' AS rule FROM src WHERE length(last_eoi) > 50
UNION ALL
SELECT incident_id, event_id, 'last_ipi' AS column_name, 'max_length' AS rule FROM src WHERE length(last_ipi) > 50
UNION ALL
SELECT incident_id, event_id, 'lsi' AS column_name, 'max_length' AS rule FROM src WHERE length(lsi) > 50
UNION ALL
SELECT incident_id, event_id, 'last_odi_udi' AS column_name, 'max_length' AS rule FROM src WHERE length(last_odi_udi) > 50
UNION ALL
SELECT incident_id, event_id, 'info_source' AS column_name, 'max_length' AS rule FROM src WHERE length(info_source) > 50
UNION ALL
SELECT incident_id, event_id, 'repair_order' AS column_name, 'fits_int32' AS rule FROM src WHERE repair_order < -2147483648 OR repair_order > 2147483647
UNION ALL
SELECT incident_id, event_id, 'cad_id' AS column_name, 'max_length' AS rule FROM src WHERE length(cad_id) > 50
UNION ALL
SELECT incident_id, event_id, 'seq_no' AS column_name, 'max_length' AS rule FROM src WHERE length(seq_no) > 50
UNION ALL
SELECT incident_id, event_id, 'sharepoint' AS column_name, 'max_length' AS rule FROM src WHERE length(sharepoint) > 5000
UNION ALL
SELECT incident_id, event_id, 'all_circuits_involved' AS column_name, 'max_length' AS rule FROM src WHERE length(all_circuits_involved) > 5000
UNION ALL
SELECT incident_id, event_id, 'all_structures_involved' AS column_name, 'max_length' AS rule FROM src WHERE length(all_structures_involved) > 5000
UNION ALL
SELECT incident_id, event_id, 'notification' AS column_name, 'fits_int32' AS rule FROM src WHERE notification < -2147483648 OR notification > 2147483647
UNION ALL
SELECT incident_id, event_id, 'work_order' AS column_name, 'fits_int32' AS rule FROM src WHERE work_order < -2147483648 OR work_order > 2147483647
