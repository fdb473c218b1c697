-- weather from responses
SELECT date, temp, cloudcover, precip FROM weather
