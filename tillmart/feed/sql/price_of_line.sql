-- An expression: unit_price rounded half to even as a float, or null.
CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND abs(TRY_CAST(unit_price AS DOUBLE)) < 1e9
     THEN TRY_CAST(round_even(TRY_CAST(unit_price AS DOUBLE) * 100, 0) / 100 AS DECIMAL(10, 2)) END
