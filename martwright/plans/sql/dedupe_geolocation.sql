-- over: marketplace model
SELECT * FROM geolocation
