SELECT layer, count(*) AS n_units, max(n_inputs) AS n_inputs
FROM (SELECT layer, unit, any_value(len(w)) AS n_inputs FROM model_weights GROUP BY layer, unit)
GROUP BY layer
