-- An expression: whether a row's value breaks its rule.
CASE op
  WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold
  WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold
  WHEN '==' THEN value = threshold WHEN '!=' THEN value <> threshold
END
