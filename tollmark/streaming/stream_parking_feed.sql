-- uses: parking_feed
SELECT * FROM parking_feed
