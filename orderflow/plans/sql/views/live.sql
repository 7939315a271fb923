SELECT * FROM stored WHERE source = 'live'
