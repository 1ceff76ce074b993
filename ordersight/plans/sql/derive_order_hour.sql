SELECT *, CASE
    WHEN regexp_full_match(order_time, '(0?[1-9]|1[0-2]):[0-5][0-9](:[0-5][0-9])? [AaPp][Mm]')
      THEN CAST(CAST(regexp_extract(order_time, '^([0-9]+)', 1) AS INTEGER) % 12
                + CASE WHEN upper(right(order_time, 2)) = 'PM' THEN 12 ELSE 0 END AS INTEGER)
    WHEN regexp_full_match(order_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN CAST(regexp_extract(order_time, '^([0-9]+)', 1) AS INTEGER)
  END AS order_hour FROM order_lines
