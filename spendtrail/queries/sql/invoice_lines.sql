SELECT rseg.*, budat, rbstat FROM rseg JOIN rbkp USING (belnr, gjahr)
