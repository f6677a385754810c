-- The product list of each distinct page; null if it has none that can be read.
SELECT page_no,
       CASE WHEN json_type(document, '$.products') = 'ARRAY'
            THEN json_extract(document, '$.products[*]') END AS products
FROM (SELECT DISTINCT page_no, if(json_valid(body), body, NULL) AS document FROM catalog_pages)
