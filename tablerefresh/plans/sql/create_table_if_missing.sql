-- A target created from the contract and loaded with incident_snapshot.
SELECT * FROM incident_snapshot
