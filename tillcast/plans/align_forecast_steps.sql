-- align forecast steps
SELECT week_end, step, actual, raw AS forecast FROM weekly_test, weekly_means
