-- incident_snapshot cast to the contract's types, which it already has.
SELECT * FROM incident_snapshot
