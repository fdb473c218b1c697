-- daily category sales
SELECT * FROM daily_panel
