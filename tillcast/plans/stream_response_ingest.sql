-- stream response ingest: the daily weather table
SELECT date, temp, cloudcover, precip FROM weather
