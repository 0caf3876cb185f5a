SELECT DISTINCT
    'Fluxo Cambial' || event[length('Estatísticas do setor externo') + 1:] AS event,
    e.release_date AS reference_date,
    [e.release_date + days::INT FOR days IN range(1, 8) IF isodow(e.release_date + days::INT) <= 5][3] AS release_date
FROM bank_calendar_events e
WHERE e.event ^@ 'Estatísticas do setor externo'
