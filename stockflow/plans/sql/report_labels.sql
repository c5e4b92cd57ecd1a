-- Display labels: Bs amounts, day-first dates, upper-case lines.
WITH v AS (SELECT id, round(CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(total) AS DOUBLE) AS DECIMAL(28,8)) END, 2) AS t, CASE WHEN regexp_full_match(trim(fecha_salida), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS DATE)
          WHEN regexp_full_match(trim(fecha_salida), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(trim(fecha_salida), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) END AS d, linea FROM salidas)
SELECT id,
       CASE WHEN t IS NULL THEN NULL WHEN t < 0 THEN '-Bs' || format('{:,.2f}', CAST(-t AS DOUBLE))
            ELSE 'Bs' || format('{:,.2f}', CAST(t AS DOUBLE)) END AS total_label,
       strftime(d, '%d/%m/%Y') AS fecha_label, upper(linea) AS linea_label
FROM v
