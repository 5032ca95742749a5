SELECT * FROM bought
