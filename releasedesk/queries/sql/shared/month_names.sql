SELECT unnest(names) AS month_name, generate_subscripts(names, 1) AS month_no
FROM (SELECT ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
              'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'] AS names)
