SELECT stem FROM objects WHERE ext = '.jpg'
INTERSECT
SELECT stem FROM objects WHERE ext = '.json'
